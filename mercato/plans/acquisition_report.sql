-- Monthly traffic by channel and referring site, with baskets and orders.
WITH listed(host, medium, source) AS (VALUES
    ('searchly.example', 'search', 'Searchly'), ('findit.test', 'search', 'Findit'), ('portal.example', 'search', 'Portal'),
    ('news.portal.example', 'news', 'Portal News'), ('socialbook.example', 'social', 'Socialbook'), ('pinboard.test', 'social', 'Pinboard')
),
sessions AS (SELECT * FROM {{web_sessions_fact}} AS s),
bought AS (
    SELECT session_id, count(*) FILTER (event_type IN ('product_added', 'Product Added')) AS adds,
           count(*) FILTER (event_type IN ('order_completed', 'Order Completed')) AS orders
    FROM {{web_events_fact}} AS e GROUP BY session_id
),
sited AS (
    SELECT s.*, l.medium, l.source FROM sessions AS s
    LEFT JOIN listed AS l ON lower(s.referrer_host) = l.host OR ends_with(lower(s.referrer_host), '.' || l.host)
    QUALIFY row_number() OVER (PARTITION BY s.session_id ORDER BY length(l.host) DESC NULLS LAST) = 1
)
SELECT CAST(date_trunc('month', session_start_ts) AS DATE) AS month, channel, coalesce(medium, 'none') AS referrer_medium,
       coalesce(source, 'none') AS referrer_source, count(*) AS sessions, count(DISTINCT blended_user_id) AS users,
       count(*) FILTER (user_session_number = 1) AS new_users, count(*) FILTER (is_bounced_session) AS bounced_sessions,
       CAST(coalesce(sum(adds), 0) AS BIGINT) AS product_adds, CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders
FROM sited LEFT JOIN bought USING (session_id)
GROUP BY ALL
