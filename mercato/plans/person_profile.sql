-- Each measure looked up for every person from the identities that belong to it.
WITH ids AS MATERIALIZED (SELECT * FROM {{person_identities}}),
visits AS (
    SELECT i.person_id, count(*) AS sessions, min(session_start_ts) AS first_visit_ts, max(session_end_ts) AS last_visit_ts
    FROM {{web_sessions_fact}} AS s JOIN ids AS i ON i.identity = 'visitor:' || s.visitor_id GROUP BY ALL
),
owned AS MATERIALIZED (
    SELECT i.person_id, o.* FROM shop_orders AS o
    JOIN ids AS i ON i.identity = CASE WHEN o.customer_id IS NULL THEN 'email:' || lower(trim(o.email)) ELSE 'customer:' || o.customer_id END
),
orders AS (SELECT person_id, count(*) AS orders, max(created_timestamp) AS last_order_ts FROM owned GROUP BY ALL),
payments AS (
    SELECT person_id, sum(CASE WHEN t.kind IN ('sale', 'capture') THEN t.amount WHEN t.kind = 'refund' THEN -t.amount END) AS net
    FROM (SELECT person_id, unnest(transactions) AS t FROM owned) WHERE t.status = 'success' GROUP BY ALL
),
kinds AS (
    SELECT o.person_id, p.product_type, sum(l.quantity) AS quantity
    FROM owned AS o JOIN shop_order_lines AS l ON l.order_id = o.order_id JOIN shop_products AS p ON p.product_id = l.product_id
    WHERE p.product_type IS NOT NULL GROUP BY ALL
),
favourites AS (
    SELECT person_id, product_type FROM kinds
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY quantity DESC, product_type) = 1
),
wrote AS (
    SELECT i.person_id, count(DISTINCT c.conversation_id) AS conversations
    FROM helpdesk_conversations AS c JOIN ids AS i ON i.identity = 'contact:' || c.author_id GROUP BY ALL
),
clicked AS (
    SELECT i.person_id, count(*) AS email_clicks FROM contact_activity AS a JOIN ids AS i ON i.identity = 'contact:' || a.contact_id
    WHERE a.source = 'mailer' AND lower(a.action) = 'click' GROUP BY ALL
)
SELECT p.person_id, p.identities, coalesce(v.sessions, 0) AS sessions, v.first_visit_ts, v.last_visit_ts,
       coalesce(o.orders, 0) AS orders, o.last_order_ts, CAST(coalesce(m.net, 0) AS DECIMAL(28,2)) AS lifetime_net,
       f.product_type AS favourite_product_type, coalesce(w.conversations, 0) AS conversations, coalesce(c.email_clicks, 0) AS email_clicks
FROM (SELECT person_id, count(*) AS identities FROM ids GROUP BY ALL) AS p
LEFT JOIN visits AS v USING (person_id) LEFT JOIN orders AS o USING (person_id) LEFT JOIN payments AS m USING (person_id)
LEFT JOIN favourites AS f USING (person_id) LEFT JOIN wrote AS w USING (person_id) LEFT JOIN clicked AS c USING (person_id)
