-- Every customer's segment in every quarter since the first order, then counted by move.
WITH orders AS (
    SELECT customer_id, CAST(date_trunc('quarter', created_timestamp) AS DATE) AS quarter, total_price
    FROM shop_orders WHERE customer_id IS NOT NULL
),
quarters AS (
    SELECT CAST(unnest(generate_series(min(quarter), max(quarter), INTERVAL 3 MONTH)) AS DATE) AS quarter FROM orders
),
spent AS (SELECT customer_id, quarter, coalesce(sum(total_price), 0) AS spend, count(*) AS n FROM orders GROUP BY ALL),
grouped AS (SELECT *, ntile(4) OVER (PARTITION BY quarter ORDER BY spend, customer_id) AS tile FROM spent),
first_orders AS (SELECT customer_id, min(quarter) AS first_quarter FROM orders GROUP BY ALL),
every AS (
    SELECT f.customer_id, q.quarter, coalesce(g.spend, 0) AS spend,
           CASE g.tile WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium' WHEN 3 THEN 'High' WHEN 4 THEN 'Top' ELSE 'Inactive' END AS segment,
           sum(coalesce(g.n, 0)) OVER (PARTITION BY f.customer_id ORDER BY q.quarter) AS orders_so_far
    FROM first_orders AS f
    JOIN quarters AS q ON q.quarter >= f.first_quarter
    LEFT JOIN grouped AS g ON g.customer_id = f.customer_id AND g.quarter = q.quarter
),
moves AS (
    SELECT *, coalesce(lag(segment) OVER (PARTITION BY customer_id ORDER BY quarter), 'New') AS from_segment FROM every
)
SELECT quarter, from_segment, segment AS to_segment, count(*) AS customers,
       count(*) FILTER (orders_so_far >= 2) AS repeat_customers, CAST(sum(spend) AS DECIMAL(28,2)) AS spend
FROM moves GROUP BY ALL
