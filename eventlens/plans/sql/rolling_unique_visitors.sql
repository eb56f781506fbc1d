SELECT window_end, count(*) AS views, count(DISTINCT user_id) AS visitors
FROM (
    SELECT user_id, unnest(range(floor(ts / 3600)::BIGINT * 3600 + 86400, ts, -3600)) AS window_end
    FROM ($stored_views)
)
WHERE user_id IS NOT NULL
GROUP BY ALL
