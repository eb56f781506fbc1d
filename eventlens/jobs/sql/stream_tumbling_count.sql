SELECT floor(ts / 3600)::BIGINT * 3600 + 3600 AS window_end, behavior, count(*) AS cnt
FROM behavior_events
WHERE ts IS NOT NULL
GROUP BY ALL
