-- Per product: sold, refunded and net quantity and subtotal, with first and latest order.
WITH r AS (
    SELECT order_line_id, sum(coalesce(r.quantity, 0)) AS q, sum(coalesce(r.subtotal, 0)) AS s
    FROM (SELECT order_line_id, unnest(refunds) AS r FROM shop_order_lines) GROUP BY 1
),
x AS (
    SELECT l.product_id, o.created_timestamp, coalesce(l.quantity, 0) AS q, coalesce(l.price, 0) * coalesce(l.quantity, 0) AS s,
           coalesce(r.q, 0) AS rq, coalesce(r.s, 0) AS rs
    FROM shop_order_lines l JOIN shop_orders o ON o.order_id = l.order_id LEFT JOIN r ON r.order_line_id = l.order_line_id
    WHERE l.product_id IS NOT NULL
)
SELECT product_id, CAST(sum(q) AS BIGINT) AS quantity_sold, CAST(sum(s) AS DECIMAL(28,2)) AS subtotal_sold,
       CAST(sum(rq) AS BIGINT) AS quantity_refunded, CAST(sum(rs) AS DECIMAL(28,2)) AS subtotal_refunded,
       CAST(sum(q) - sum(rq) AS BIGINT) AS quantity_net, CAST(sum(s) - sum(rs) AS DECIMAL(28,2)) AS subtotal_net,
       min(created_timestamp) AS first_order_ts, max(created_timestamp) AS latest_order_ts
FROM x GROUP BY product_id
