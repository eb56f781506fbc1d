SELECT floor(ts_ms / 3600000)::BIGINT * 3600 + 3600 AS window_end, channel, behavior, count(*) AS cnt
FROM (SELECT DISTINCT user_id, behavior, channel, ts_ms FROM market_events WHERE ts_ms IS NOT NULL)
GROUP BY ALL
