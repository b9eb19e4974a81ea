-- Latest ad versions with UTM tags filled from the parent campaign and network.
WITH top AS (SELECT ad_id, max(loaded_at) AS top FROM ad_loads GROUP BY ad_id),
ads AS (SELECT DISTINCT a.* FROM ad_loads a JOIN top t ON t.ad_id = a.ad_id AND a.loaded_at = t.top),
ctop AS (SELECT ad_campaign_id, max(loaded_at) AS top FROM ad_campaign_loads GROUP BY ad_campaign_id),
parents AS (
    SELECT c.ad_campaign_id, max(c.ad_campaign_name) AS parent_name
    FROM ad_campaign_loads c JOIN ctop t ON t.ad_campaign_id = c.ad_campaign_id AND c.loaded_at = t.top
    GROUP BY c.ad_campaign_id
)
SELECT DISTINCT md5(coalesce(a.ad_id, '') || '-' || coalesce(a.ad_network, '')) AS ad_pk,
       a.ad_id, a.ad_status, a.ad_type, a.ad_group_id, a.ad_campaign_id, a.ad_network,
       coalesce(lower(a.ad_utm_campaign), lower(p.parent_name)) AS utm_campaign,
       coalesce(a.ad_utm_medium, 'paid') AS utm_medium,
       coalesce(a.ad_utm_source, CASE a.ad_network WHEN 'facebook' THEN 'facebook' WHEN 'adwords' THEN 'adwords' END) AS utm_source,
       lower(a.ad_utm_content) AS utm_content
FROM ads a LEFT JOIN parents p ON p.ad_campaign_id = a.ad_campaign_id
