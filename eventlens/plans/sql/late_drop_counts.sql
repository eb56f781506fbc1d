WITH clocked AS (
    SELECT ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM ($stored_views)
)
SELECT window_end, count(*) FILTER (clock IS NULL OR clock < window_end) AS kept,
    count(*) FILTER (clock >= window_end) AS dropped
FROM (SELECT clock, unnest(range(floor(ts / 300)::BIGINT * 300 + 3600, ts, -300)) AS window_end FROM clocked)
GROUP BY window_end
