-- Merged contacts and the latest deals that list one of their ids.
WITH ct AS (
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
deals AS (
    SELECT * FROM crm_deals WHERE loaded_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY loaded_at DESC, deal_last_modified_ts DESC NULLS LAST,
                                deal_pipeline_stage_id DESC NULLS LAST, deal_name DESC NULLS LAST, company_id DESC NULLS LAST) = 1
),
links AS (SELECT DISTINCT deal_id, unnest(contact_ids) AS contact_id FROM deals),
cids AS (SELECT contact_pk, unnest(contact_ids) AS contact_id FROM contacts_dim),
pairs AS (SELECT DISTINCT c.contact_pk, l.deal_id FROM links l JOIN cids c ON c.contact_id = l.contact_id)
SELECT contact_pk, deal_id, md5(deal_id) AS deal_pk FROM pairs
