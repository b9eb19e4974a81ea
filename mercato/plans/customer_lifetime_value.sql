-- Per customer: order span and count, mean order value and lifetime payments.
WITH t AS (
    SELECT o.customer_id, unnest(o.transactions) AS t FROM shop_orders o WHERE o.customer_id IS NOT NULL
),
pay AS (
    SELECT customer_id, sum(CASE WHEN t.status = 'success' AND t.kind IN ('sale', 'capture') THEN coalesce(t.amount, 0) ELSE 0 END) AS spent,
           sum(CASE WHEN t.status = 'success' AND t.kind = 'refund' THEN coalesce(t.amount, 0) ELSE 0 END) AS refunded
    FROM t GROUP BY 1
),
o AS (
    SELECT customer_id, min(created_timestamp) AS first_order_ts, max(created_timestamp) AS latest_order_ts, count(*) AS order_count,
           avg(total_price) AS avg_order_value
    FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT o.customer_id, first_order_ts, latest_order_ts, CAST(order_count AS BIGINT) AS order_count, CAST(avg_order_value AS DECIMAL(22,6)) AS avg_order_value,
       CAST(coalesce(spent, 0) AS DECIMAL(28,2)) AS lifetime_spent, CAST(coalesce(refunded, 0) AS DECIMAL(28,2)) AS lifetime_refunded,
       CAST(coalesce(spent, 0) - coalesce(refunded, 0) AS DECIMAL(28,2)) AS lifetime_net
FROM o LEFT JOIN pay ON pay.customer_id = o.customer_id
