-- Daily ad and campaign reports of both networks, latest load per report day.
WITH ranked AS (
    SELECT *, max(loaded_at) OVER (PARTITION BY report_level, ad_id, campaign_id, date_start) AS top
    FROM ad_report_loads
),
latest AS (SELECT DISTINCT * EXCLUDE (top) FROM ranked WHERE loaded_at = top)
SELECT report_level, ad_id, campaign_id, ad_network, date_start,
       CAST(CASE ad_network WHEN 'facebook' THEN spend WHEN 'adwords' THEN CAST(cost_micros AS DECIMAL(24,6)) / 1000000 END AS DECIMAL(24,6)) AS cost,
       CAST(CASE ad_network WHEN 'facebook' THEN CASE WHEN clicks IS NULL OR clicks = 0 THEN NULL ELSE CAST(spend AS DECIMAL(24,6)) / clicks END
                            WHEN 'adwords' THEN CAST(average_cost_micros AS DECIMAL(24,6)) / 1000000 END AS DECIMAL(24,6)) AS average_cost,
       CAST(CAST(budget_amount_micros AS DECIMAL(24,6)) / 1000000 AS DECIMAL(24,6)) AS budget,
       clicks,
       CASE WHEN ad_network = 'adwords' AND report_level = 'ad' THEN NULL ELSE impressions END AS impressions,
       CASE WHEN ad_network = 'adwords' AND report_level = 'ad' THEN NULL ELSE reach END AS reach,
       conversions, invalid_clicks, average_time_on_site, bounce_rate, conversion_value, loaded_at
FROM latest
