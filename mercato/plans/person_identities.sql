-- Every identity with the lowest identity that any chain of records links it to.
WITH RECURSIVE records AS (
    SELECT 'visitor:' || anonymous_id AS a, user_id AS u, anonymous_id AS raw FROM web_pages
    UNION SELECT 'visitor:' || anonymous_id, user_id, anonymous_id FROM web_tracks
),
pairs AS (
    SELECT CASE WHEN trim(raw) <> '' THEN a END AS a,
           CASE WHEN trim(u) = '' THEN NULL WHEN contains(u, '@') THEN 'email:' || lower(trim(u)) ELSE 'customer:' || u END AS b
    FROM records
    UNION SELECT 'customer:' || customer_id, CASE WHEN trim(email) <> '' THEN 'email:' || lower(trim(email)) END FROM shop_customers
    UNION SELECT 'customer:' || customer_id, CASE WHEN trim(email) <> '' THEN 'email:' || lower(trim(email)) END FROM shop_orders
    UNION SELECT CASE WHEN trim(contact_id) <> '' THEN 'contact:' || contact_id END,
                 CASE WHEN trim(contact_email) <> '' THEN 'email:' || lower(trim(contact_email)) END FROM crm_contacts
),
links AS (SELECT a, b FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL UNION SELECT b, a FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL),
every AS (SELECT a AS identity FROM pairs WHERE a IS NOT NULL UNION SELECT b FROM pairs WHERE b IS NOT NULL),
reached AS (
    SELECT identity, identity AS other FROM every
    UNION SELECT r.identity, l.b FROM reached AS r JOIN links AS l ON l.a = r.other
)
SELECT identity, split_part(identity, ':', 1) AS identity_type, min(other) AS person_id FROM reached GROUP BY identity
