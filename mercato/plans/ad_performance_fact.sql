-- Per ad and day: reported figures beside clicks observed in web events.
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
),
all_events AS (SELECT event_ts, visitor_id, utm_source, utm_campaign FROM enriched),
atop AS (SELECT ad_id, max(loaded_at) AS top FROM ad_loads GROUP BY ad_id),
ads AS (SELECT DISTINCT a.* FROM ad_loads a JOIN atop t ON t.ad_id = a.ad_id AND a.loaded_at = t.top),
ctop AS (SELECT ad_campaign_id, max(loaded_at) AS top FROM ad_campaign_loads GROUP BY ad_campaign_id),
parents AS (
    SELECT c.ad_campaign_id, max(c.ad_campaign_name) AS parent_name
    FROM ad_campaign_loads c JOIN ctop t ON t.ad_campaign_id = c.ad_campaign_id AND c.loaded_at = t.top
    GROUP BY c.ad_campaign_id
),
ads_dim AS (
SELECT DISTINCT md5(coalesce(a.ad_id, '') || '-' || coalesce(a.ad_network, '')) AS ad_pk,
       a.ad_id, a.ad_status, a.ad_type, a.ad_group_id, a.ad_campaign_id, a.ad_network,
       coalesce(lower(a.ad_utm_campaign), lower(p.parent_name)) AS utm_campaign,
       coalesce(a.ad_utm_medium, 'paid') AS utm_medium,
       coalesce(a.ad_utm_source, CASE a.ad_network WHEN 'facebook' THEN 'facebook' WHEN 'adwords' THEN 'adwords' END) AS utm_source,
       lower(a.ad_utm_content) AS utm_content
FROM ads a LEFT JOIN parents p ON p.ad_campaign_id = a.ad_campaign_id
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
ad_tags AS (
    SELECT ad_id, max({'s': utm_source, 'c': utm_campaign}) AS t
    FROM ads_dim WHERE ad_group_id IS NOT NULL AND utm_campaign IS NOT NULL GROUP BY ad_id
),
daily AS (
    SELECT ad_id, ad_network, CAST(date_start AS DATE) AS day, CAST(sum(cost) AS DECIMAL(24,6)) AS cost,
           sum(clicks) AS clicks, sum(impressions) AS impressions,
           avg(average_time_on_site) AS avg_time_on_site, avg(bounce_rate) AS avg_bounce_rate
    FROM reports WHERE report_level = 'ad' GROUP BY 1, 2, 3
),
observed AS (
    SELECT utm_source, utm_campaign, CAST(event_ts AS DATE) AS day, count(*) AS n
    FROM all_events WHERE utm_source IN ('adwords', 'facebook', 'instagram') AND utm_campaign IS NOT NULL GROUP BY 1, 2, 3
),
joined AS (
    SELECT d.*, CAST(coalesce(o.n, 0) AS BIGINT) AS total_clicks
    FROM daily d JOIN ad_tags a ON a.ad_id = d.ad_id
    LEFT JOIN observed o ON o.utm_source = a.t.s AND o.utm_campaign = a.t.c AND o.day = d.day
)
SELECT ad_id, ad_network, day, cost, CAST(clicks AS BIGINT) AS clicks, CAST(impressions AS BIGINT) AS impressions,
       avg_time_on_site, avg_bounce_rate, total_clicks,
       CASE WHEN clicks = 0 THEN NULL ELSE total_clicks / clicks END AS actual_vs_reported_clicks_pct,
       CASE WHEN clicks = 0 THEN NULL ELSE CAST(cost AS DOUBLE) / clicks END AS reported_cpc,
       CASE WHEN total_clicks = 0 THEN NULL ELSE CAST(cost AS DOUBLE) / total_clicks END AS actual_cpc,
       CASE WHEN impressions = 0 THEN NULL ELSE clicks / impressions END AS reported_ctr,
       CASE WHEN impressions = 0 THEN NULL ELSE total_clicks / impressions END AS actual_ctr,
       CASE WHEN impressions = 0 THEN NULL ELSE 1000 * CAST(cost AS DOUBLE) / impressions END AS reported_cpm
FROM joined
