-- Contacts merged by exact name across feeds, with category and segment.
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
)
SELECT contact_pk, contact_name, contact_ids, company_ids, emails, created_date, is_pro, is_active, accepts_marketing,
       lifetime_value, purchase_count, sample_orders, non_sample_orders, category,
       CASE WHEN is_pro THEN 'Pro ' || category ELSE category END AS segment
FROM contacts
