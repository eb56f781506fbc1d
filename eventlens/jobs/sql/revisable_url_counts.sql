-- The GET rows of `requests` that each window takes, on time or as a revision.
WITH clocked AS (
    SELECT url, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM requests
    WHERE method = 'GET' AND url IS NOT NULL AND ts IS NOT NULL
)
SELECT window_end, url, count(*) FILTER (clock IS NULL OR clock < window_end + 2) AS first_cnt,
    count(*) FILTER (clock >= window_end + 2) AS revisions, count(*) AS cnt
FROM (SELECT *, unnest(range(floor(ts / 5)::BIGINT * 5 + 600, ts, -5)) AS window_end FROM clocked)
WHERE clock IS NULL OR clock < window_end + 62
GROUP BY window_end, url
