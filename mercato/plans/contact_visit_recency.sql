-- Latest page view and 90-day page views per contact before 2026-01-01.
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
),
ct AS (
    SELECT * FROM crm_contacts QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY contact_id)
),
contacts_dim AS (
    SELECT md5(contact_name) AS contact_pk, contact_name,
           list_sort(list_distinct(list(contact_id))) AS contact_ids,
           list_sort(list_distinct(list(contact_company_id))) AS company_ids,
           list_sort(list_distinct(list(lower(contact_email)))) AS emails,
           min(contact_created_date) AS created_date, bool_or(contact_is_pro) AS is_pro, bool_or(contact_is_active) AS is_active,
           bool_or(contact_accepts_marketing) AS accepts_marketing, max(contact_lifetime_value) AS lifetime_value,
           max(contact_purchase_count) AS purchase_count,
           CAST(coalesce(max(contact_sample_orders), 0) AS BIGINT) AS sample_orders,
           CAST(coalesce(max(contact_non_sample_orders), 0) AS BIGINT) AS non_sample_orders
    FROM ct WHERE contact_name IS NOT NULL GROUP BY contact_name
),
contacts AS (
    SELECT *, CASE WHEN non_sample_orders > 0 THEN 'Decorator' WHEN sample_orders > 0 THEN 'Customer' ELSE 'Visitor' END AS category
    FROM contacts_dim
),
history AS (
    SELECT c.contact_pk, b.event_source, b.event_id, b.event_type, b.event_ts, b.event_details, b.page_url
    FROM blended b JOIN (SELECT contact_pk, unnest(emails) AS email FROM contacts_dim) c ON c.email = b.blended_user_id
    WHERE contains(b.blended_user_id, '@')
)
SELECT contact_pk, max(event_ts) AS last_visit_ts,
       arg_max(event_details, (event_ts, event_source, event_id)) AS last_page_title,
       CAST(CASE WHEN count(CASE WHEN event_ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 90 DAY AND event_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN 1 END) > 0
            THEN count(CASE WHEN event_ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 90 DAY AND event_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN 1 END) END AS BIGINT) AS views_90d
FROM history WHERE event_type = 'Page View' GROUP BY contact_pk
