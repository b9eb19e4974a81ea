-- Orders' touches by comparing session numbers directly, one row per order and touch.
WITH sessions AS MATERIALIZED (SELECT * FROM {{web_sessions_fact}}),
events AS MATERIALIZED (
    SELECT event_id, event_ts, session_id FROM {{web_events_fact}}
    WHERE event_source = 'track' AND event_type = 'order_completed' AND visitor_id IS NOT NULL
),
messages AS (SELECT id, arg_max(order_id, uuid_ts) AS order_id FROM web_tracks GROUP BY id),
order_events AS (
    SELECT o.order_id, e.event_ts, e.event_id, e.session_id
    FROM shop_orders AS o
    JOIN messages AS m ON m.order_id = CAST(o.order_id AS VARCHAR)
    JOIN events AS e ON e.event_id = m.id
    QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY e.event_ts, e.event_id) = 1
),
numbered AS (
    SELECT e.order_id, s.blended_user_id, s.user_session_number AS number,
           coalesce(lag(s.user_session_number) OVER (PARTITION BY s.blended_user_id ORDER BY e.event_ts, e.event_id), 0) AS previous
    FROM order_events AS e JOIN sessions AS s ON s.session_id = e.session_id
),
payments AS (
    SELECT order_id, sum(CASE WHEN kind IN ('sale', 'capture') THEN amount_converted WHEN kind = 'refund' THEN -amount_converted END) AS value
    FROM {{transactions_fact}} WHERE status = 'success' GROUP BY order_id
),
top AS (SELECT ad_id, max(loaded_at) AS loaded_at FROM ad_loads GROUP BY ad_id),
ads AS (
    SELECT a.ad_id, max(a.ad_campaign_id) AS ad_campaign_id
    FROM ad_loads AS a JOIN top AS t ON t.ad_id = a.ad_id AND t.loaded_at = a.loaded_at
    GROUP BY a.ad_id HAVING max(a.ad_campaign_id) IS NOT NULL
),
touches AS (
    SELECT n.order_id, a.ad_campaign_id, CAST(date_trunc('month', s.session_start_ts) AS DATE) AS month,
           coalesce(p.value, 0) AS value, count(*) OVER (PARTITION BY n.order_id) AS touches,
           s.user_session_number = max(CASE WHEN a.ad_id IS NOT NULL THEN s.user_session_number END) OVER (PARTITION BY n.order_id) AS is_last_ad
    FROM numbered AS n
    JOIN sessions AS s ON s.blended_user_id = n.blended_user_id
        AND (s.user_session_number = n.number OR (s.user_session_number < n.number AND s.user_session_number > n.previous))
    LEFT JOIN ads AS a ON a.ad_id = s.utm_content
    LEFT JOIN payments AS p ON p.order_id = n.order_id
),
credits AS (
    SELECT ad_campaign_id, month, sum(CASE WHEN is_last_ad THEN value ELSE 0 END) AS last_ad, sum(CAST(value AS DOUBLE) / touches) AS even
    FROM touches WHERE ad_campaign_id IS NOT NULL GROUP BY ALL
),
cost AS (
    SELECT a.ad_campaign_id, CAST(date_trunc('month', CAST(r.date_start AS DATE)) AS DATE) AS month, sum(r.cost) AS cost
    FROM {{ad_report_latest}} AS r JOIN ads AS a ON a.ad_id = r.ad_id WHERE r.report_level = 'ad' GROUP BY ALL
),
summed AS (
    SELECT ad_campaign_id, month, CAST(coalesce(cost, 0) AS DECIMAL(24,6)) AS cost,
           CAST(coalesce(last_ad, 0) AS DECIMAL(28,2)) AS last_ad_value, coalesce(even, 0) AS even_value
    FROM cost FULL JOIN credits USING (ad_campaign_id, month)
)
SELECT *, CASE WHEN cost <> 0 THEN CAST(last_ad_value AS DOUBLE) / CAST(cost AS DOUBLE) END AS return_last_ad,
       CASE WHEN cost <> 0 THEN even_value / CAST(cost AS DOUBLE) END AS return_even
FROM summed
