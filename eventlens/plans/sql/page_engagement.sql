WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts, seq) AS gap
    FROM web_requests
    WHERE method = 'GET' AND ip IS NOT NULL AND ts IS NOT NULL AND NOT starts_with(url, '/static/')
),
numbered AS (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY ip ORDER BY ts, seq) AS visit FROM gaps),
traced AS (
    SELECT *, row_number() OVER in_order = 1 AS is_entry, lead(ts) OVER in_order - ts AS stay,
        count(DISTINCT url) OVER (PARTITION BY ip, visit) AS pages
    FROM numbered
    WINDOW in_order AS (PARTITION BY ip, visit ORDER BY ts, seq)
)
SELECT url, count(*) AS views, count(DISTINCT (ip, visit)) AS visits, count(*) FILTER (is_entry) AS entries,
    count(*) FILTER (stay IS NULL) AS exits, count(*) FILTER (is_entry AND pages = 1) AS bounces,
    sum(stay)::DOUBLE / count(stay) AS mean_stay_seconds
FROM traced
GROUP BY url
