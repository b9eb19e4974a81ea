-- Storefront customers shaped as contacts with tracked checkout counts.
WITH latest AS (
    SELECT * FROM web_tracks QUALIFY row_number() OVER (PARTITION BY id ORDER BY uuid_ts DESC, event DESC, original_timestamp DESC NULLS LAST,
        order_id DESC NULLS LAST, checkout_id DESC NULLS LAST, user_id DESC NULLS LAST, currency DESC NULLS LAST, total DESC NULLS LAST,
        products DESC NULLS LAST, presentment_amount DESC NULLS LAST) = 1
),
done AS (
    SELECT json_extract_string(context_external_ids, '$[0].id') AS contact_id, coalesce(contains(products, 'Sample'), false) AS s
    FROM latest WHERE event = 'order_completed' AND json_valid(context_external_ids) AND json_type(context_external_ids) = 'ARRAY'
),
cnt AS (
    SELECT contact_id, CAST(count(CASE WHEN s THEN 1 END) AS BIGINT) AS sample_orders, CAST(count(CASE WHEN NOT s THEN 1 END) AS BIGINT) AS non_sample_orders
    FROM done GROUP BY 1
)
SELECT CAST(c.customer_id AS VARCHAR) AS contact_id, c.first_name || ' ' || c.last_name AS contact_name, c.email AS contact_email,
       coalesce(c.account_state = 'enabled', false) AS is_active,
       coalesce(len(list_filter(c.tags, lambda t: t IN ('PRO', 'PRO_25', 'PRO_20', 'PRO_15', 'PRO_FACEBOOK'))) > 0, false) AS is_pro,
       n.sample_orders, n.non_sample_orders, c.created_timestamp AS created_date
FROM shop_customers c LEFT JOIN cnt n ON n.contact_id = CAST(c.customer_id AS VARCHAR)
