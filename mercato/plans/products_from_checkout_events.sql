-- Distinct products of valid tracked checkout baskets.
WITH latest AS (
    SELECT * FROM web_tracks QUALIFY row_number() OVER (PARTITION BY id ORDER BY uuid_ts DESC, event DESC, original_timestamp DESC NULLS LAST,
        order_id DESC NULLS LAST, checkout_id DESC NULLS LAST, user_id DESC NULLS LAST, currency DESC NULLS LAST, total DESC NULLS LAST,
        products DESC NULLS LAST, presentment_amount DESC NULLS LAST) = 1
),
items AS (
    SELECT DISTINCT
        json_extract_string(i, '$.sku') AS sku, json_extract_string(i, '$.product_id') AS product_id,
        CAST(json_extract(i, '$.shopify_product_id') AS BIGINT) AS shopify_product_id,
        CAST(json_extract(i, '$.shopify_variant_id') AS BIGINT) AS shopify_variant_id,
        json_extract_string(i, '$.brand') AS brand, json_extract_string(i, '$.category') AS category,
        json_extract_string(i, '$.name') AS name, CAST(json_extract_string(i, '$.price') AS DECIMAL(18,2)) AS price,
        json_extract_string(i, '$.variant') AS variant
    FROM (
        SELECT unnest(json_extract(products, '$[*]')) AS i FROM latest
        WHERE event = 'order_completed' AND json_valid(products) AND json_type(products) = 'ARRAY' AND json_array_length(products) > 0
    )
)
SELECT md5(coalesce(product_id, '') || coalesce(CAST(shopify_variant_id AS VARCHAR), '') || coalesce(category, '') || coalesce(variant, '')) AS product_uid,
       sku, product_id, shopify_product_id, shopify_variant_id, brand, category, name, price, variant,
       coalesce(contains(lower(variant), 'sample'), false) OR coalesce(contains(lower(category), 'sample box'), false) AS is_sample
FROM items
