-- Companies merged by name after folding merged-away companies into survivors.
WITH RECURSIVE latest AS (
    SELECT * FROM crm_companies QUALIFY company_last_modified_date = max(company_last_modified_date) OVER (PARTITION BY company_id)
),
ids AS (SELECT DISTINCT company_id FROM latest),
raw AS (
    SELECT DISTINCT l.company_id, l.successor_company_id AS s FROM latest l JOIN ids i ON i.company_id = l.successor_company_id
    WHERE l.successor_company_id <> l.company_id
),
edges AS (SELECT company_id, max(s) AS s FROM raw GROUP BY company_id HAVING count(*) = 1),
n AS (SELECT count(*) AS n FROM edges),
walk(start, cur, hops) AS (
    SELECT company_id, company_id, 0 FROM ids
    UNION ALL
    SELECT w.start, e.s, w.hops + 1 FROM walk w JOIN edges e ON e.company_id = w.cur JOIN n ON w.hops < n.n
),
ends AS (SELECT start, cur, hops FROM walk w WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.company_id = w.cur)),
closure AS (
    SELECT i.company_id, coalesce(e.cur, i.company_id) AS survivor_id, CAST(coalesce(e.hops, 0) AS BIGINT) AS hops
    FROM ids i LEFT JOIN ends e ON e.start = i.company_id
),
sname AS (SELECT company_id AS survivor_id, min(company_name) AS sn FROM latest GROUP BY company_id),
rows AS (
    SELECT l.*, c.survivor_id, (c.survivor_id <> l.company_id AND s.sn IS NOT NULL) AS moved,
           CASE WHEN c.survivor_id <> l.company_id AND s.sn IS NOT NULL THEN s.sn ELSE l.company_name END AS ename
    FROM latest l JOIN closure c ON c.company_id = l.company_id LEFT JOIN sname s ON s.survivor_id = c.survivor_id
),
companies_dim AS (
    SELECT md5(ename) AS company_pk, ename AS company_name, list_sort(list_distinct(list(company_id))) AS company_ids,
           max(CASE WHEN NOT moved THEN company_industry END) AS industry, max(CASE WHEN NOT moved THEN company_website END) AS website,
           max(CASE WHEN NOT moved THEN company_phone END) AS phone, max(CASE WHEN NOT moved THEN company_city END) AS city,
           max(CASE WHEN NOT moved THEN company_country END) AS country, max(CASE WHEN NOT moved THEN company_finance_status END) AS finance_status,
           max(CASE WHEN NOT moved THEN company_currency_code END) AS currency_code,
           min(CASE WHEN NOT moved THEN company_created_date END) AS created_date,
           max(CASE WHEN NOT moved THEN company_last_modified_date END) AS last_modified_date
    FROM rows WHERE ename IS NOT NULL GROUP BY ename HAVING bool_or(NOT moved)
)
SELECT * FROM companies_dim
