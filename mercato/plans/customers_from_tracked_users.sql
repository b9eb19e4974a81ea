-- Tracked users as customer records with first and last activity.
WITH pages_latest AS (
    SELECT * FROM web_pages QUALIFY row_number() OVER (PARTITION BY id ORDER BY uuid_ts DESC, received_at DESC NULLS LAST,
        anonymous_id DESC NULLS LAST, user_id DESC NULLS LAST, url DESC NULLS LAST, context_page_title DESC NULLS LAST,
        context_page_referrer DESC NULLS LAST, context_user_agent DESC NULLS LAST, context_campaign_source DESC NULLS LAST,
        context_campaign_medium DESC NULLS LAST, context_campaign_name DESC NULLS LAST, context_campaign_content DESC NULLS LAST,
        context_campaign_term DESC NULLS LAST) = 1
),
tracks_latest AS (
    SELECT * FROM web_tracks QUALIFY row_number() OVER (PARTITION BY id ORDER BY uuid_ts DESC, event DESC, received_at DESC NULLS LAST,
        anonymous_id DESC NULLS LAST, user_id DESC NULLS LAST, context_page_url DESC NULLS LAST, event_text DESC NULLS LAST,
        context_page_referrer DESC NULLS LAST, context_user_agent DESC NULLS LAST, context_campaign_source DESC NULLS LAST,
        context_campaign_medium DESC NULLS LAST, context_campaign_name DESC NULLS LAST, context_campaign_content DESC NULLS LAST,
        context_campaign_term DESC NULLS LAST) = 1
),
raw AS (
    SELECT 'page' AS event_source, id AS event_id, 'Page View' AS event_type, received_at AS event_ts, anonymous_id AS visitor_id,
           user_id, url AS page_url, context_page_title AS event_details, uuid_ts FROM pages_latest
    UNION ALL
    SELECT 'track', id, event, received_at, anonymous_id, user_id, context_page_url, event_text, uuid_ts FROM tracks_latest
),
ev AS (SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY event_source, event_id ORDER BY uuid_ts DESC) = 1),
stitched AS (
    SELECT visitor_id, user_id FROM ev WHERE visitor_id IS NOT NULL AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY event_ts DESC, event_id DESC, event_source DESC) = 1
),
blended AS (
    SELECT e.*, coalesce(s.user_id, e.visitor_id) AS blended_user_id FROM ev e LEFT JOIN stitched s ON s.visitor_id = e.visitor_id
    WHERE e.visitor_id IS NOT NULL
)
SELECT user_id AS customer_id, min(event_ts) AS created_at, max(event_ts) AS last_modified_at, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT visitor_id) AS BIGINT) AS visitors
FROM ev WHERE user_id IS NOT NULL GROUP BY user_id
