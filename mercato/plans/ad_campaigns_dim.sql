-- Latest campaign versions (ties kept, copies once) with derived UTM tags.
WITH top AS (SELECT ad_campaign_id, max(loaded_at) AS top FROM ad_campaign_loads GROUP BY ad_campaign_id),
latest AS (
    SELECT DISTINCT c.* FROM ad_campaign_loads c JOIN top t ON t.ad_campaign_id = c.ad_campaign_id AND c.loaded_at = t.top
)
SELECT md5(coalesce(ad_campaign_id, '') || '-' || coalesce(ad_network, '')) AS ad_campaign_pk,
       ad_campaign_id, ad_campaign_name, ad_campaign_status, campaign_buying_type,
       ad_campaign_start_date, ad_campaign_end_date, ad_network,
       CASE ad_network WHEN 'adwords' THEN 'adwords' WHEN 'facebook' THEN 'facebook'
                       WHEN 'newsletter' THEN 'newsletter' WHEN 'hs_email' THEN 'hs_email' END AS utm_source,
       CASE ad_network WHEN 'adwords' THEN 'ppc' WHEN 'facebook' THEN 'paid_social'
                       WHEN 'newsletter' THEN 'email' WHEN 'hs_email' THEN 'email' END AS utm_medium,
       lower(ad_campaign_name) AS utm_campaign
FROM latest
