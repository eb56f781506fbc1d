SELECT floor(ts / 3600)::BIGINT * 3600 + 3600 AS window_end, count(*) AS cnt
FROM ($ingest_user_behavior)
WHERE behavior = 'pv'
GROUP BY ALL
