SELECT window_end, behavior, count(*) AS cnt
FROM (SELECT behavior, unnest(range(floor(ts / 300)::BIGINT * 300 + 3600, ts, -300)) AS window_end FROM behavior_events)
GROUP BY ALL
