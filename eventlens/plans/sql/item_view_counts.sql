SELECT window_end, item_id, count(*) AS cnt
FROM (SELECT item_id, unnest(range(floor(ts / 300)::BIGINT * 300 + 3600, ts, -300)) AS window_end FROM ($stored_views))
WHERE item_id IS NOT NULL
GROUP BY ALL
