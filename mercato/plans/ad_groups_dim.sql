-- One current row per ad group from the ad load with the greatest version and tie-breakers.
SELECT md5(ad_group_id || '-' || ad_network) AS ad_group_pk, ad_group_id, ad_group_name, ad_group_status, ad_campaign_id, ad_network
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ad_group_id
        ORDER BY loaded_at DESC NULLS LAST, ad_id DESC NULLS LAST, ad_group_status DESC NULLS LAST,
                 ad_group_name DESC NULLS LAST, ad_campaign_id DESC NULLS LAST, ad_network DESC NULLS LAST) AS rn
    FROM ad_loads WHERE ad_group_id IS NOT NULL AND loaded_at IS NOT NULL
) WHERE rn = 1
