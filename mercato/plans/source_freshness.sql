-- Age of each source's newest load at 2026-01-01, warning after one day.
WITH t AS (
    SELECT 'web_pages' AS table_name, max(uuid_ts) AS newest_load FROM web_pages
    UNION ALL SELECT 'web_tracks', max(uuid_ts) FROM web_tracks
    UNION ALL SELECT 'ad_campaign_loads', max(loaded_at) FROM ad_campaign_loads
    UNION ALL SELECT 'ad_loads', max(loaded_at) FROM ad_loads
    UNION ALL SELECT 'ad_report_loads', max(loaded_at) FROM ad_report_loads
    UNION ALL SELECT 'crm_contacts', max(loaded_at) FROM crm_contacts
)
SELECT table_name, newest_load,
       CAST(epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch(date_trunc('second', newest_load)) AS BIGINT) AS age_s,
       CASE WHEN newest_load IS NULL THEN 'error'
            WHEN epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch(date_trunc('second', newest_load)) > 86400 THEN 'warn' ELSE 'pass' END AS status
FROM t
