-- Per order: total price adjusted by adjustments and line refunds with tax.
WITH adj AS (
    SELECT order_id, sum(coalesce(a.amount, 0) + coalesce(a.tax_amount, 0)) AS adj FROM (SELECT order_id, unnest(adjustments) AS a FROM shop_orders) GROUP BY 1
),
ref AS (
    SELECT order_id, sum(coalesce(r.subtotal, 0) + coalesce(r.total_tax, 0)) AS ref FROM (SELECT order_id, unnest(refunds) AS r FROM shop_order_lines) GROUP BY 1
)
SELECT o.order_id, o.total_price, CAST(coalesce(adj.adj, 0) AS DECIMAL(28,2)) AS adjustments, CAST(coalesce(ref.ref, 0) AS DECIMAL(28,2)) AS refunds,
       CAST(o.total_price + coalesce(adj.adj, 0) - coalesce(ref.ref, 0) AS DECIMAL(28,2)) AS order_adjusted_total
FROM shop_orders o LEFT JOIN adj ON adj.order_id = o.order_id LEFT JOIN ref ON ref.order_id = o.order_id
