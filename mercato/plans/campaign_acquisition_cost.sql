-- Monthly ad cost per attributed first order, per campaign.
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
conversions AS (
    SELECT coalesce(s.user_id, e.visitor_id) AS blended_user_id,
           min(CASE WHEN e.event_type = 'order_completed' THEN e.event_ts END) AS conversion_ts,
           min(CASE WHEN e.event_type = 'customer_created' THEN e.event_ts END) AS signup_ts
    FROM ev e LEFT JOIN stitched s ON s.visitor_id = e.visitor_id
    GROUP BY 1
    HAVING min(CASE WHEN e.event_type = 'order_completed' THEN e.event_ts END) IS NOT NULL
),
paths AS (
    SELECT w.*, c.conversion_ts, c.signup_ts,
           row_number() OVER (PARTITION BY w.blended_user_id ORDER BY w.session_start_ts, w.session_id) AS k,
           count(*) OVER (PARTITION BY w.blended_user_id) AS n,
           coalesce(c.conversion_ts BETWEEN w.session_start_ts AND w.session_end_ts, false) AS is_conversion_session,
           coalesce(w.session_start_ts BETWEEN c.signup_ts AND c.conversion_ts, false) AS is_trialing_session
    FROM web_sessions w JOIN conversions c ON c.blended_user_id = w.blended_user_id
    WHERE w.session_start_ts <= c.conversion_ts
),
weighted AS (
    SELECT *, (221 * k - 200) // (2 * k) AS w,
           sum((221 * k - 200) // (2 * k)) OVER (PARTITION BY blended_user_id) AS wsum,
           bool_or(is_conversion_session) OVER (PARTITION BY blended_user_id) AS has_conv
    FROM paths
),
attribution AS (
    SELECT blended_user_id, session_id, session_start_ts, CAST(k AS BIGINT) AS session_seq, conversion_ts, signup_ts,
           is_conversion_session, is_trialing_session,
           CAST(CASE WHEN k = 1 THEN 1 ELSE 0 END AS DECIMAL(4,2)) AS first_click_attrib,
           CAST(CASE WHEN k = n THEN 1 ELSE 0 END AS DECIMAL(4,2)) AS last_click_attrib,
           CAST(((200 + n) // (2 * n)) / 100 AS DECIMAL(4,2)) AS even_click_attrib,
           CASE WHEN has_conv THEN CAST(((200 * w + wsum) // (2 * wsum)) / 100 AS DECIMAL(4,2)) END AS time_decay_attrib,
           utm_content
    FROM weighted
),
ad_top AS (SELECT ad_id, max(loaded_at) AS top FROM ad_loads GROUP BY ad_id),
ad_latest AS (SELECT a.* FROM ad_loads a JOIN ad_top t ON t.ad_id = a.ad_id AND a.loaded_at = t.top),
ads AS (
    SELECT DISTINCT l.ad_id, l.ad_network, c.ad_campaign_id
    FROM ad_latest l JOIN (SELECT ad_id, max(ad_campaign_id) AS ad_campaign_id FROM ad_latest GROUP BY ad_id) c ON c.ad_id = l.ad_id
    WHERE c.ad_campaign_id IS NOT NULL
),
by_ad AS (
SELECT CAST(a.session_start_ts AS DATE) AS session_date, ads.ad_id, ads.ad_network, ads.ad_campaign_id,
       CAST(sum(first_click_attrib) AS DECIMAL(18,2)) AS first_click_attrib,
       CAST(sum(last_click_attrib) AS DECIMAL(18,2)) AS last_click_attrib,
       CAST(sum(even_click_attrib) AS DECIMAL(18,2)) AS even_click_attrib,
       CAST(coalesce(sum(time_decay_attrib), 0) AS DECIMAL(18,2)) AS time_decay_attrib
FROM attribution a JOIN ads ON a.utm_content = ads.ad_id
GROUP BY 1, 2, 3, 4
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
ad_campaign AS (SELECT DISTINCT ad_id, ad_campaign_id FROM ads),
cost AS (
    SELECT c.ad_campaign_id, date_trunc('month', CAST(r.date_start AS DATE)) AS month, sum(r.cost) AS cost
    FROM reports r JOIN ad_campaign c ON c.ad_id = r.ad_id WHERE r.report_level = 'ad' GROUP BY 1, 2
),
credits AS (
    SELECT ad_campaign_id, date_trunc('month', session_date) AS month,
           sum(last_click_attrib) AS last_click_conversions, sum(even_click_attrib) AS even_click_conversions
    FROM by_ad GROUP BY 1, 2
),
joined AS (
    SELECT coalesce(c.ad_campaign_id, k.ad_campaign_id) AS ad_campaign_id, CAST(coalesce(c.month, k.month) AS DATE) AS month,
           CAST(coalesce(c.cost, 0) AS DECIMAL(24,6)) AS cost,
           CAST(coalesce(k.last_click_conversions, 0) AS DECIMAL(18,2)) AS last_click_conversions,
           CAST(coalesce(k.even_click_conversions, 0) AS DECIMAL(18,2)) AS even_click_conversions
    FROM cost c FULL OUTER JOIN credits k ON k.ad_campaign_id = c.ad_campaign_id AND k.month = c.month
)
SELECT *, CASE WHEN last_click_conversions = 0 THEN NULL ELSE CAST(cost AS DOUBLE) / CAST(last_click_conversions AS DOUBLE) END AS cac_last_click,
          CASE WHEN even_click_conversions = 0 THEN NULL ELSE CAST(cost AS DOUBLE) / CAST(even_click_conversions AS DOUBLE) END AS cac_even_click
FROM joined
