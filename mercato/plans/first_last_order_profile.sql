-- Per customer: first and last order attributes and first and last line attributes.
WITH lines_e AS (
    SELECT l.*, o.customer_id, o.created_timestamp AS order_created_ts, p.product_type,
           CASE WHEN contains(lower(l.variant_title), 'sample') OR contains(lower(p.product_type), 'sample box') THEN 'Sample'
                WHEN contains(lower(l.title), 'paint brochure') OR contains(lower(l.variant_title), 'default title')
                     OR contains(lower(p.product_type), 'supplies') OR contains(lower(p.product_type), 'service')
                     OR l.title IS NULL OR l.variant_title IS NULL OR p.product_type IS NULL THEN NULL
                ELSE 'Product' END AS line_class
    FROM shop_order_lines l JOIN shop_orders o ON o.order_id = l.order_id
    LEFT JOIN shop_products p ON p.product_id = l.product_id
),
tax AS (
    SELECT order_line_id, t.title AS tax_title, t.price AS tax_amount, t.rate AS tax_rate FROM (
        SELECT order_line_id, unnest(tax_lines) AS t FROM shop_order_lines
    ) QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY t.index DESC NULLS LAST, t.price DESC NULLS LAST, t.title DESC NULLS LAST) = 1
),
lines_r AS (
    SELECT e.*, x.tax_title, x.tax_amount, x.tax_rate,
           CAST(CASE WHEN line_class = 'Sample' THEN quantity ELSE 0 END AS BIGINT) AS sample_quantity,
           CAST(CASE WHEN line_class = 'Product' THEN quantity ELSE 0 END AS BIGINT) AS product_quantity,
           CAST(coalesce(price, 0) * coalesce(quantity, 0) AS DECIMAL(18,2)) AS gross_revenue,
           CAST(coalesce(price, 0) * coalesce(quantity, 0) - coalesce(x.tax_amount, 0) AS DECIMAL(18,2)) AS gross_revenue_excl_tax,
           CAST(coalesce(price, 0) * coalesce(quantity, 0) - coalesce(total_discount, 0) AS DECIMAL(18,2)) AS net_revenue,
           CAST(coalesce(price, 0) * coalesce(quantity, 0) - coalesce(total_discount, 0) - coalesce(x.tax_amount, 0) AS DECIMAL(18,2)) AS net_revenue_excl_tax
    FROM lines_e e LEFT JOIN tax x ON x.order_line_id = e.order_line_id
),
flags AS (
    SELECT order_id, bool_or(line_class = 'Sample') AS has_sample, bool_or(line_class = 'Product') AS has_product,
           count(CASE WHEN line_class = 'Product' THEN 1 END) AS product_lines, count(*) AS line_count,
           sum(net_revenue_excl_tax) AS net_rev, bool_or(is_gift_card) AS gift
    FROM lines_r GROUP BY order_id
),
o AS (
    SELECT o.*, coalesce(f.gift, false) AS gift,
           row_number() OVER (PARTITION BY customer_id ORDER BY created_timestamp, o.order_id) AS rf,
           row_number() OVER (PARTITION BY customer_id ORDER BY created_timestamp DESC, o.order_id DESC) AS rl
    FROM shop_orders o LEFT JOIN flags f ON f.order_id = o.order_id WHERE o.customer_id IS NOT NULL
),
l AS (
    SELECT customer_id, title, product_type, line_class,
           row_number() OVER (PARTITION BY customer_id ORDER BY order_created_ts, order_id, quantity, order_line_id) AS rf,
           row_number() OVER (PARTITION BY customer_id ORDER BY order_created_ts DESC, order_id DESC, quantity DESC, order_line_id DESC) AS rl
    FROM lines_r WHERE customer_id IS NOT NULL
)
SELECT f.customer_id, f.billing_address_city AS first_city, f.billing_address_country_code AS first_country_code,
       f.landing_site_base_url AS first_landing_url, f.referring_site AS first_referring_site, f.gift AS first_has_gift_card,
       la.billing_address_city AS last_city, la.billing_address_country_code AS last_country_code,
       la.landing_site_base_url AS last_landing_url, la.referring_site AS last_referring_site, la.gift AS last_has_gift_card,
       lf.title AS first_title, lf.product_type AS first_product_type, ll.title AS last_title, ll.product_type AS last_product_type,
       ll.line_class AS last_line_class
FROM (SELECT * FROM o WHERE rf = 1) f JOIN (SELECT * FROM o WHERE rl = 1) la ON la.customer_id = f.customer_id
LEFT JOIN (SELECT * FROM l WHERE rf = 1) lf ON lf.customer_id = f.customer_id
LEFT JOIN (SELECT * FROM l WHERE rl = 1) ll ON ll.customer_id = f.customer_id
