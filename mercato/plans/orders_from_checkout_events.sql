-- Orders rebuilt from tracked completion events with valid baskets.
WITH latest AS (
    SELECT * FROM web_tracks QUALIFY row_number() OVER (PARTITION BY id ORDER BY uuid_ts DESC, event DESC, original_timestamp DESC NULLS LAST,
        order_id DESC NULLS LAST, checkout_id DESC NULLS LAST, user_id DESC NULLS LAST, currency DESC NULLS LAST, total DESC NULLS LAST,
        products DESC NULLS LAST, presentment_amount DESC NULLS LAST) = 1
),
completed AS (
    SELECT * FROM latest
    WHERE event = 'order_completed' AND json_valid(products) AND json_type(products) = 'ARRAY' AND json_array_length(products) > 0
    QUALIFY row_number() OVER (PARTITION BY order_id, CASE WHEN order_id IS NULL THEN id END ORDER BY original_timestamp NULLS LAST, id) = 1
),
after AS (
    SELECT order_id, sum(CASE WHEN event = 'order_refunded' THEN presentment_amount END) AS refund_amount,
           max(CASE WHEN event = 'order_refunded' THEN original_timestamp END) AS refunded_at,
           bool_or(event = 'order_refunded') AS refunded, bool_or(event = 'order_deleted') AS deleted
    FROM latest WHERE event IN ('order_refunded', 'order_deleted') GROUP BY order_id
)
SELECT c.order_id, c.checkout_id, c.user_id, c.original_timestamp AS ordered_at, c.currency, c.total,
       md5(coalesce(json_extract_string(products, '$[0].product_id'), '') || coalesce(json_extract_string(products, '$[0].shopify_variant_id'), '')
           || coalesce(json_extract_string(products, '$[0].category'), '') || coalesce(json_extract_string(products, '$[0].variant'), '')) AS product_uid,
       CAST(json_array_length(products) AS BIGINT) AS item_count,
       CAST(a.refund_amount AS DECIMAL(28,2)) AS refund_amount, a.refunded_at,
       coalesce(a.deleted, false) AS is_deleted,
       NOT coalesce(a.refunded, false) AND NOT coalesce(a.deleted, false) AS is_paid_order
FROM completed c LEFT JOIN after a ON a.order_id = c.order_id
