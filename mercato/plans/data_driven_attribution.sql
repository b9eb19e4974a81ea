-- Walks from the start are followed step by step until almost none is under way, once for each removed channel.
WITH RECURSIVE sessions AS MATERIALIZED (
    SELECT session_id, blended_user_id, user_session_number, channel FROM {{web_sessions_fact}}
),
credited AS MATERIALIZED (SELECT session_id, blended_user_id FROM {{attribution_fact}}),
journeys AS (
    SELECT s.*, s.blended_user_id IN (SELECT blended_user_id FROM credited) AS converted FROM sessions AS s
    WHERE s.session_id IN (SELECT session_id FROM credited) OR s.blended_user_id NOT IN (SELECT blended_user_id FROM credited)
),
steps AS (
    SELECT coalesce(lag('c:' || channel) OVER w, 'start') AS a, 'c:' || channel AS b FROM journeys
    WINDOW w AS (PARTITION BY blended_user_id ORDER BY user_session_number)
    UNION ALL
    SELECT 'c:' || arg_max(channel, user_session_number), CASE WHEN any_value(converted) THEN 'conversion' ELSE 'none' END
    FROM journeys GROUP BY blended_user_id
),
chances AS MATERIALIZED (SELECT a, b, count(*) / sum(count(*)) OVER (PARTITION BY a) AS p FROM steps GROUP BY a, b),
removals AS (SELECT DISTINCT b AS gone FROM steps WHERE b LIKE 'c:%' UNION ALL SELECT 'nothing'),
walks AS (
    SELECT gone, 'start' AS place, CAST(1 AS DOUBLE) AS p, 0 AS n FROM removals
    UNION ALL
    SELECT w.gone, c.b, sum(w.p * c.p), w.n + 1
    FROM walks AS w JOIN chances AS c ON c.a = w.place AND c.b <> w.gone
    WHERE w.n < 3000 AND w.p > 1e-16
    GROUP BY w.gone, c.b, w.n
),
reached AS (SELECT gone, coalesce(sum(p) FILTER (WHERE place = 'conversion'), 0) AS p FROM walks GROUP BY gone),
effects AS (
    SELECT gone, 1 - p / nullif((SELECT p FROM reached WHERE gone = 'nothing'), 0) AS effect FROM reached WHERE gone <> 'nothing'
)
SELECT substr(gone, 3) AS channel, (SELECT count(*) FROM steps WHERE b = gone) AS sessions, effect AS removal_effect,
       effect / sum(effect) OVER () AS credit_share,
       effect / sum(effect) OVER () * (SELECT count(DISTINCT blended_user_id) FROM credited) AS conversions
FROM effects
