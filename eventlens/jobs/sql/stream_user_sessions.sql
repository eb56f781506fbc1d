WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS gap
    FROM behavior_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit FROM gaps)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS event_count,
    count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys
FROM numbered
GROUP BY user_id, visit
