-- Per line: refunds, net quantity and subtotal, and catalogue variant attributes.
WITH v AS (SELECT v.variant_id, v.title, v.sku, v.price FROM (SELECT unnest(variants) AS v FROM shop_products)),
r AS (
    SELECT order_line_id, sum(coalesce(r.quantity, 0)) AS q, sum(coalesce(r.subtotal, 0)) AS s
    FROM (SELECT order_line_id, unnest(refunds) AS r FROM shop_order_lines) GROUP BY 1
)
SELECT l.order_line_id, l.variant_id, v.title AS variant_title, v.sku AS variant_sku, v.price AS variant_price,
       CAST(coalesce(r.q, 0) AS BIGINT) AS refunded_quantity, CAST(coalesce(l.quantity, 0) - coalesce(r.q, 0) AS BIGINT) AS quantity_net,
       CAST(coalesce(r.s, 0) AS DECIMAL(28,2)) AS refunded_subtotal,
       CAST(coalesce(l.price, 0) * coalesce(l.quantity, 0) - coalesce(r.s, 0) AS DECIMAL(28,2)) AS subtotal_net
FROM shop_order_lines l LEFT JOIN v ON v.variant_id = l.variant_id LEFT JOIN r ON r.order_line_id = l.order_line_id
