-- Per campaign and day: reported figures beside sessions that carried the campaign's tags.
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
    SELECT 'page' AS event_source, id AS event_id, 'Page View' AS event_type, received_at AS event_ts,
           anonymous_id AS visitor_id, user_id, url AS page_url, context_page_referrer AS referrer_url,
           context_user_agent AS ua, context_campaign_source AS s, context_campaign_medium AS m,
           context_campaign_name AS c, context_campaign_content AS ct, context_campaign_term AS t, uuid_ts
    FROM pages_latest
    UNION ALL
    SELECT 'track', id, event, received_at, anonymous_id, user_id, context_page_url, context_page_referrer,
           context_user_agent, context_campaign_source, context_campaign_medium, context_campaign_name,
           context_campaign_content, context_campaign_term, uuid_ts
    FROM tracks_latest
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_source, event_id ORDER BY uuid_ts DESC) AS rn FROM raw
    ) WHERE rn = 1
),
enriched AS (
    SELECT event_source, event_id, event_type, event_ts, visitor_id, user_id, page_url,
           nullif(regexp_extract(page_url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^/?#:]*)', 1), '') AS page_url_host,
           replace(nullif(regexp_extract(referrer_url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^/?#:]*)', 1), ''), 'www.', '') AS referrer_host,
           nullif(regexp_extract(page_url, '[?&]gclid=([^&#]*)', 1), '') AS gclid,
           lower(s) AS utm_source, lower(m) AS utm_medium, lower(c) AS utm_campaign, lower(ct) AS utm_content, lower(t) AS utm_term,
           CASE
             WHEN lower(ua) LIKE '%android%' THEN 'Android'
             WHEN replace(split_part(split_part(ua, '(', 2), ' ', 1), ';', '') = 'iPhone' THEN 'iPhone'
             WHEN replace(split_part(split_part(ua, '(', 2), ' ', 1), ';', '') IN ('iPad', 'iPod') THEN 'Tablet'
             WHEN replace(split_part(split_part(ua, '(', 2), ' ', 1), ';', '') IN ('Windows', 'Macintosh', 'X11') THEN 'Desktop'
             ELSE 'Uncategorized'
           END AS device_category,
           CAST(epoch(date_trunc('second', event_ts)) AS BIGINT) AS sec
    FROM latest
),
gaps AS (
    SELECT *,
           lag(sec) OVER w AS prev_sec,
           lead(sec) OVER w AS next_sec
    FROM enriched WHERE visitor_id IS NOT NULL
    WINDOW w AS (PARTITION BY visitor_id ORDER BY event_ts, event_id, event_source)
),
numbered AS (
    SELECT *,
           sum(CASE WHEN prev_sec IS NULL OR sec - prev_sec > 1800 THEN 1 ELSE 0 END)
             OVER (PARTITION BY visitor_id ORDER BY event_ts, event_id, event_source ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_number
    FROM gaps
)
, ev AS (
    SELECT *, md5(visitor_id || '-' || CAST(session_number AS VARCHAR)) AS session_id FROM numbered
),
stitched AS (
    SELECT visitor_id, user_id FROM (
        SELECT visitor_id, user_id,
               row_number() OVER (PARTITION BY visitor_id ORDER BY event_ts DESC, event_id DESC, event_source DESC) AS rn
        FROM ev WHERE user_id IS NOT NULL
    ) WHERE rn = 1
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY visitor_id, session_number ORDER BY event_ts, event_id, event_source) AS rn_first,
                  row_number() OVER (PARTITION BY visitor_id, session_number ORDER BY event_ts DESC, event_id DESC, event_source DESC) AS rn_last
        FROM ev
    )
),
rolled AS (
    SELECT visitor_id, session_number, any_value(session_id) AS session_id,
           min(event_ts) AS session_start_ts, max(event_ts) AS session_end_ts, count(*) AS events,
           max(CASE WHEN rn_first = 1 THEN utm_source END) AS utm_source,
           max(CASE WHEN rn_first = 1 THEN utm_medium END) AS utm_medium,
           max(CASE WHEN rn_first = 1 THEN utm_campaign END) AS utm_campaign,
           max(CASE WHEN rn_first = 1 THEN utm_content END) AS utm_content,
           max(CASE WHEN rn_first = 1 THEN utm_term END) AS utm_term,
           max(CASE WHEN rn_first = 1 THEN referrer_host END) AS referrer_host,
           max(CASE WHEN rn_first = 1 THEN page_url END) AS first_page_url,
           max(CASE WHEN rn_last = 1 THEN page_url END) AS last_page_url,
           max(CASE WHEN rn_first = 1 THEN device_category END) AS device_category
    FROM firsts GROUP BY visitor_id, session_number
),
sessions AS (
    SELECT r.*, coalesce(s.user_id, r.visitor_id) AS blended_user_id,
           CAST(epoch(date_trunc('second', session_end_ts)) AS BIGINT) - CAST(epoch(date_trunc('second', session_start_ts)) AS BIGINT) AS duration_in_s
    FROM rolled r LEFT JOIN stitched s ON s.visitor_id = r.visitor_id
),
cadence AS (
    SELECT *,
           row_number() OVER (PARTITION BY blended_user_id ORDER BY session_start_ts, session_id) AS user_session_number,
           lag(session_start_ts) OVER (PARTITION BY blended_user_id ORDER BY session_start_ts, session_id) AS prev_start
    FROM sessions
),
web_sessions AS (
    SELECT session_id, visitor_id, CAST(session_number AS BIGINT) AS session_number, blended_user_id, session_start_ts, session_end_ts,
           CAST(events AS BIGINT) AS events, utm_source, utm_medium, utm_campaign, utm_content, utm_term, referrer_host,
           first_page_url, last_page_url, device_category, duration_in_s,
           CASE WHEN duration_in_s < 10 THEN '0s to 9s' WHEN duration_in_s < 30 THEN '10s to 29s'
                WHEN duration_in_s < 60 THEN '30s to 59s' ELSE '60s or more' END AS duration_in_s_tier,
           events = 1 AS is_bounced_session,
           CASE WHEN utm_medium IN ('cpc', 'ppc') THEN 'Paid Search' WHEN utm_medium = 'email' THEN 'Email'
                WHEN utm_medium = 'social' THEN 'Social' WHEN referrer_host IS NOT NULL THEN 'Referral' ELSE 'Direct' END AS channel,
           CAST(user_session_number AS BIGINT) AS user_session_number,
           CAST(floor(epoch(session_start_ts) / 60) - floor(epoch(prev_start) / 60) AS BIGINT) AS mins_between_sessions
    FROM cadence
),
ctop AS (SELECT ad_campaign_id, max(loaded_at) AS top FROM ad_campaign_loads GROUP BY ad_campaign_id),
clatest AS (
    SELECT DISTINCT c.* FROM ad_campaign_loads c JOIN ctop t ON t.ad_campaign_id = c.ad_campaign_id AND c.loaded_at = t.top
),
campaigns_dim AS (
SELECT md5(coalesce(ad_campaign_id, '') || '-' || coalesce(ad_network, '')) AS ad_campaign_pk,
       ad_campaign_id, ad_campaign_name, ad_campaign_status, campaign_buying_type,
       ad_campaign_start_date, ad_campaign_end_date, ad_network,
       CASE ad_network WHEN 'adwords' THEN 'adwords' WHEN 'facebook' THEN 'facebook'
                       WHEN 'newsletter' THEN 'newsletter' WHEN 'hs_email' THEN 'hs_email' END AS utm_source,
       CASE ad_network WHEN 'adwords' THEN 'ppc' WHEN 'facebook' THEN 'paid_social'
                       WHEN 'newsletter' THEN 'email' WHEN 'hs_email' THEN 'email' END AS utm_medium,
       lower(ad_campaign_name) AS utm_campaign
FROM clatest
),
rranked AS (
    SELECT *, max(loaded_at) OVER (PARTITION BY report_level, ad_id, campaign_id, date_start) AS top
    FROM ad_report_loads
),
rlatest AS (SELECT DISTINCT * EXCLUDE (top) FROM rranked WHERE loaded_at = top),
reports AS (
SELECT report_level, ad_id, campaign_id, ad_network, date_start,
       CAST(CASE ad_network WHEN 'facebook' THEN spend WHEN 'adwords' THEN CAST(cost_micros AS DECIMAL(24,6)) / 1000000 END AS DECIMAL(24,6)) AS cost,
       CAST(CASE ad_network WHEN 'facebook' THEN CASE WHEN clicks IS NULL OR clicks = 0 THEN NULL ELSE CAST(spend AS DECIMAL(24,6)) / clicks END
                            WHEN 'adwords' THEN CAST(average_cost_micros AS DECIMAL(24,6)) / 1000000 END AS DECIMAL(24,6)) AS average_cost,
       CAST(CAST(budget_amount_micros AS DECIMAL(24,6)) / 1000000 AS DECIMAL(24,6)) AS budget,
       clicks,
       CASE WHEN ad_network = 'adwords' AND report_level = 'ad' THEN NULL ELSE impressions END AS impressions,
       CASE WHEN ad_network = 'adwords' AND report_level = 'ad' THEN NULL ELSE reach END AS reach,
       conversions, invalid_clicks, average_time_on_site, bounce_rate, conversion_value, loaded_at
FROM rlatest
),
tags AS (
    SELECT ad_campaign_id, max({'s': utm_source, 'c': utm_campaign}) AS t
    FROM campaigns_dim WHERE utm_campaign IS NOT NULL GROUP BY ad_campaign_id
),
daily AS (
    SELECT campaign_id, ad_network, CAST(date_start AS DATE) AS day, CAST(sum(cost) AS DECIMAL(24,6)) AS cost,
           sum(clicks) AS clicks, sum(impressions) AS impressions
    FROM reports WHERE report_level = 'campaign' GROUP BY 1, 2, 3
),
observed AS (
    SELECT utm_source, utm_campaign, CAST(session_start_ts AS DATE) AS day, count(*) AS n
    FROM web_sessions GROUP BY 1, 2, 3
),
joined AS (
    SELECT d.*, CAST(coalesce(o.n, 0) AS BIGINT) AS total_sessions
    FROM daily d JOIN tags t ON t.ad_campaign_id = d.campaign_id
    LEFT JOIN observed o ON o.utm_source = t.t.s AND o.utm_campaign = t.t.c AND o.day = d.day
)
SELECT campaign_id, ad_network, day, cost, CAST(clicks AS BIGINT) AS clicks, CAST(impressions AS BIGINT) AS impressions, total_sessions,
       CASE WHEN clicks = 0 THEN NULL ELSE total_sessions / clicks END AS actual_vs_reported_clicks_pct,
       CASE WHEN clicks = 0 THEN NULL ELSE CAST(cost AS DOUBLE) / clicks END AS reported_cpc,
       CASE WHEN impressions = 0 THEN NULL ELSE clicks / impressions END AS reported_ctr,
       CASE WHEN impressions = 0 THEN NULL ELSE total_sessions / impressions END AS actual_ctr,
       CASE WHEN impressions = 0 THEN NULL ELSE 1000 * CAST(cost AS DOUBLE) / impressions END AS reported_cpm
FROM joined
