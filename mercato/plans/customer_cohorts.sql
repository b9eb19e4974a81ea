-- Per customer and month from first order to 2025-12: monthly and running activity.
WITH lc AS (SELECT order_id, count(*) AS n FROM shop_order_lines GROUP BY order_id),
m AS (
    SELECT o.customer_id, CAST(date_trunc('month', o.created_timestamp) AS DATE) AS month, count(*) AS orders,
           sum(coalesce(o.total_price, 0)) AS spend, sum(coalesce(lc.n, 0)) AS line_items
    FROM shop_orders o LEFT JOIN lc ON lc.order_id = o.order_id WHERE o.customer_id IS NOT NULL GROUP BY 1, 2
),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY 1),
spine AS (
    SELECT customer_id, cohort_month, CAST(unnest(generate_series(cohort_month, DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
    FROM c WHERE cohort_month <= DATE '2025-12-01'
),
j AS (
    SELECT s.customer_id, s.month, s.cohort_month,
           CAST((12 * year(s.month) + month(s.month)) - (12 * year(s.cohort_month) + month(s.cohort_month)) + 1 AS BIGINT) AS month_number,
           CAST(coalesce(m.orders, 0) AS BIGINT) AS orders, CAST(coalesce(m.spend, 0) AS DECIMAL(28,2)) AS spend,
           CAST(coalesce(m.line_items, 0) AS BIGINT) AS line_items
    FROM spine s LEFT JOIN m ON m.customer_id = s.customer_id AND m.month = s.month
)
SELECT *, CAST(sum(orders) OVER w AS BIGINT) AS cumulative_orders, CAST(sum(spend) OVER w AS DECIMAL(28,2)) AS cumulative_spend,
       CAST(sum(line_items) OVER w AS BIGINT) AS cumulative_line_items
FROM j WINDOW w AS (PARTITION BY customer_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
