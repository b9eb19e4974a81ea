-- Keyed order lines with class, tax, revenue and product age.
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
first AS (SELECT product_id, min(order_created_ts) AS f FROM lines_r WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT md5(CAST(order_line_id AS VARCHAR)) AS order_line_pk, order_line_id, l.order_id, l.product_id, product_type,
       tax_title, tax_amount, tax_rate, line_class, sample_quantity, product_quantity,
       gross_revenue, gross_revenue_excl_tax, net_revenue, net_revenue_excl_tax,
       CAST((12 * year(order_created_ts) + month(order_created_ts)) - (12 * year(f.f) + month(f.f)) AS BIGINT) AS months_since_product_first_order,
       CAST(date_diff('day', date_trunc('week', f.f), date_trunc('week', order_created_ts)) // 7 AS BIGINT) AS weeks_since_product_first_order
FROM lines_r l LEFT JOIN first f ON f.product_id = l.product_id
