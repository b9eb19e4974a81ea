WITH paths AS (
    SELECT a.*, s.channel
    FROM {{attribution_fact}} AS a
    JOIN {{web_sessions_fact}} AS s ON s.session_id = a.session_id
),
users AS (
    SELECT blended_user_id, coalesce(
        (SELECT min(customer_id) FROM shop_customers WHERE CAST(customer_id AS VARCHAR) = blended_user_id),
        (SELECT min(customer_id) FROM shop_customers WHERE lower(trim(email)) = lower(trim(blended_user_id)))
    ) AS customer_id
    FROM (SELECT DISTINCT blended_user_id FROM paths)
),
valued AS (
    SELECT p.*, coalesce(v.lifetime_net, 0) AS worth
    FROM paths AS p
    JOIN users AS u ON u.blended_user_id = p.blended_user_id
    LEFT JOIN {{customer_lifetime_value}} AS v ON v.customer_id = u.customer_id
)
SELECT channel, CAST(date_trunc('month', conversion_ts) AS DATE) AS cohort_month,
    count(DISTINCT blended_user_id) AS converters,
    coalesce(sum(first_click_attrib), 0) AS first_click_conversions,
    coalesce(sum(last_click_attrib), 0) AS last_click_conversions,
    coalesce(sum(even_click_attrib), 0) AS even_click_conversions,
    coalesce(sum(time_decay_attrib), 0) AS time_decay_conversions,
    coalesce(sum(first_click_attrib * worth), 0) AS first_click_value,
    coalesce(sum(last_click_attrib * worth), 0) AS last_click_value,
    coalesce(sum(even_click_attrib * worth), 0) AS even_click_value,
    coalesce(sum(time_decay_attrib * worth), 0) AS time_decay_value
FROM valued
GROUP BY ALL
