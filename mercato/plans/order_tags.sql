-- Each order's distinct tags, sorted and comma-joined, with their count.
WITH t AS (SELECT order_id, list_sort(list_distinct(list_filter(tags, lambda x: x IS NOT NULL))) AS t FROM shop_orders)
SELECT order_id, CASE WHEN coalesce(len(t), 0) > 0 THEN array_to_string(t, ',') END AS tags, CAST(coalesce(len(t), 0) AS BIGINT) AS tag_count FROM t
