-- Orders on one side only between the checkout feed and the shop export, or with differing totals.
WITH ev AS (SELECT * FROM {{orders_from_checkout_events}} AS o),
shop AS (SELECT CAST(order_id AS VARCHAR) AS order_id, total_price, true AS on_shop FROM shop_orders WHERE customer_id IS NOT NULL),
ev_side AS (SELECT *, true AS on_events FROM ev),
j AS (
    SELECT coalesce(e.order_id, s.order_id) AS order_id,
           CASE WHEN e.on_events IS NULL THEN 'missing_in_events' WHEN s.on_shop IS NULL THEN 'missing_in_shop'
                WHEN e.total IS DISTINCT FROM s.total_price THEN 'total_mismatch' END AS status,
           e.total AS event_total, s.total_price AS shop_total, CAST(e.total - s.total_price AS DECIMAL(19,2)) AS difference
    FROM ev_side e FULL OUTER JOIN shop s ON s.order_id = e.order_id
)
SELECT * FROM j WHERE status IS NOT NULL
