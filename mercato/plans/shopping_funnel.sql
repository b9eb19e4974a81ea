WITH events AS (
    SELECT coalesce(u.user_id, e.visitor_id) AS b, e.event_ts, replace(lower(e.event_type), ' ', '_') AS kind
    FROM {{web_events_fact}} AS e
    LEFT JOIN {{user_stitching}} AS u ON u.visitor_id = e.visitor_id
    WHERE e.visitor_id IS NOT NULL
),
one AS (SELECT b, min(event_ts) AS t FROM events WHERE kind = 'product_viewed' GROUP BY b),
two AS (SELECT b, min(event_ts) AS t FROM events JOIN one USING (b) WHERE kind = 'product_added' AND event_ts >= one.t GROUP BY b),
three AS (SELECT b, min(event_ts) AS t FROM events JOIN two USING (b) WHERE kind = 'checkout_started' AND event_ts >= two.t GROUP BY b),
four AS (SELECT b, min(event_ts) AS t FROM events JOIN three USING (b) WHERE kind = 'order_completed' AND event_ts >= three.t GROUP BY b),
users AS (
    SELECT b, coalesce(
        (SELECT min(customer_id) FROM shop_customers WHERE CAST(customer_id AS VARCHAR) = b),
        (SELECT min(customer_id) FROM shop_customers WHERE lower(trim(email)) = lower(trim(b)))
    ) AS customer_id
    FROM (SELECT DISTINCT b FROM events)
),
typed AS (
    SELECT u.b, coalesce(c.customer_type, 'Unknown') AS cohort
    FROM users AS u
    LEFT JOIN (SELECT DISTINCT customer_id, customer_type FROM {{customers_dim}}) AS c ON c.customer_id = u.customer_id
),
steps(step, event_type) AS (
    VALUES (1, 'product_viewed'), (2, 'product_added'), (3, 'checkout_started'), (4, 'order_completed')
),
reached AS (
    SELECT 1 AS step, b FROM one UNION ALL SELECT 2, b FROM two UNION ALL SELECT 3, b FROM three UNION ALL SELECT 4, b FROM four
),
counted AS (
    SELECT t.cohort, s.step, s.event_type, count(DISTINCT t.b) AS cohort_users, count(DISTINCT r.b) AS users
    FROM typed AS t CROSS JOIN steps AS s
    LEFT JOIN reached AS r ON r.b = t.b AND r.step = s.step
    GROUP BY ALL
)
SELECT cohort, step, event_type, cohort_users, users,
    users / nullif(coalesce(lag(users) OVER (PARTITION BY cohort ORDER BY step), cohort_users), 0) AS conversion
FROM counted
