-- Per day and product pair bought in one order.
WITH per AS (
    SELECT l.order_id, l.product_id, p.title, sum(coalesce(l.quantity, 0)) AS qty,
           sum(coalesce(l.price, 0) * coalesce(l.quantity, 0) - coalesce(l.total_discount, 0)) AS rev
    FROM shop_order_lines l JOIN shop_products p ON p.product_id = l.product_id GROUP BY 1, 2, 3
),
po AS (SELECT per.*, o.customer_id, CAST(o.created_timestamp AS DATE) AS day FROM per JOIN shop_orders o ON o.order_id = per.order_id),
pairs AS (
    SELECT a.day, a.order_id, a.customer_id, a.product_id AS product_id_1, a.title AS title_1, b.product_id AS product_id_2, b.title AS title_2,
           a.rev AS rev_1, b.rev AS rev_2, a.qty + b.qty AS qty
    FROM po a JOIN po b ON a.order_id = b.order_id AND (a.title < b.title OR (a.title = b.title AND a.product_id < b.product_id))
),
tot AS (SELECT day, count(DISTINCT order_id) AS o, count(DISTINCT customer_id) AS c FROM po GROUP BY day),
g AS (
    SELECT day, product_id_1, title_1, product_id_2, title_2, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
           sum(rev_1) AS revenue_1, sum(rev_2) AS revenue_2, sum(qty) AS quantity
    FROM pairs GROUP BY 1, 2, 3, 4, 5
)
SELECT g.day, product_id_1, title_1, product_id_2, title_2, CAST(orders AS BIGINT) AS orders, CAST(customers AS BIGINT) AS customers,
       orders / tot.o AS order_share, CASE WHEN tot.c = 0 THEN NULL ELSE customers / tot.c END AS customer_share,
       CAST(revenue_1 AS DECIMAL(28,2)) AS revenue_1, CAST(revenue_2 AS DECIMAL(28,2)) AS revenue_2,
       CAST(revenue_1 + revenue_2 AS DECIMAL(28,2)) AS revenue, CAST(quantity AS BIGINT) AS quantity
FROM g JOIN tot ON tot.day = g.day
