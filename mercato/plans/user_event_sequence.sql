WITH events AS (
    SELECT e.event_source, e.event_id, coalesce(u.user_id, e.visitor_id) AS blended_user_id, e.session_id, e.event_ts
    FROM {{web_events_fact}} AS e
    LEFT JOIN {{user_stitching}} AS u ON u.visitor_id = e.visitor_id
    WHERE e.visitor_id IS NOT NULL
)
SELECT *,
    row_number() OVER (PARTITION BY blended_user_id ORDER BY event_ts, event_source, event_id) AS event_seq,
    row_number() OVER (PARTITION BY session_id ORDER BY event_ts, event_source, event_id) AS event_in_session_seq
FROM events
