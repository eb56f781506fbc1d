SELECT floor(ts / 3600)::BIGINT * 3600 + 3600 AS window_end, count(DISTINCT user_id) AS cnt
FROM ($stored_views)
WHERE user_id IS NOT NULL
GROUP BY ALL
