WITH timed AS (SELECT channel, behavior, floor(arrived_ms / 1000)::BIGINT AS ts FROM market_events)
SELECT window_end, channel, behavior, count(*) AS cnt
FROM (SELECT *, unnest(range(floor(ts / 5)::BIGINT * 5 + 3600, ts, -5)) AS window_end FROM timed)
GROUP BY ALL
