-- Keyed orders with per-customer sequence and cadence.
WITH seq AS (
    SELECT o.*, row_number() OVER (PARTITION BY customer_id ORDER BY created_timestamp, order_id) AS rn,
           lag(created_timestamp) OVER (PARTITION BY customer_id ORDER BY created_timestamp, order_id) AS prev,
           min(created_timestamp) OVER (PARTITION BY customer_id) AS first
    FROM shop_orders o WHERE customer_id IS NOT NULL
),
known AS (SELECT DISTINCT customer_id FROM shop_customers)
SELECT md5(CAST(s.order_id AS VARCHAR)) AS order_pk, s.order_id, s.customer_id,
       CASE WHEN k.customer_id IS NOT NULL THEN md5(CAST(s.customer_id AS VARCHAR)) END AS customer_pk,
       s.created_timestamp, s.total_price, s.financial_status, CAST(rn AS BIGINT) AS customer_order_seq_number,
       CASE WHEN rn = 1 THEN 'new' ELSE 'repeat' END AS new_vs_repeat,
       CAST(date_diff('day', CAST(prev AS DATE), CAST(s.created_timestamp AS DATE)) AS BIGINT) AS days_since_last_order,
       CAST((12 * year(s.created_timestamp) + month(s.created_timestamp)) - (12 * year(first) + month(first)) AS BIGINT) AS months_since_first_order
FROM seq s LEFT JOIN known k ON k.customer_id = s.customer_id
UNION ALL
SELECT md5(CAST(order_id AS VARCHAR)), order_id, customer_id, NULL, created_timestamp, total_price, financial_status,
       NULL, NULL, NULL, NULL
FROM shop_orders WHERE customer_id IS NULL
