-- Each company id with the end of its merge chain, by a recursive walk.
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
)
SELECT * FROM closure
