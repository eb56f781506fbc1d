SELECT window_end - 1500 AS window_start, window_end, category_id, behavior, count(*) AS cnt
FROM (SELECT *, unnest(range(floor(ts / 600)::BIGINT * 600 + 1500, ts, -600)) AS window_end FROM behavior_events)
GROUP BY window_end, category_id, behavior
