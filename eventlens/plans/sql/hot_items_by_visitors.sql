WITH counts AS (
    SELECT window_end, item_id, count(DISTINCT user_id) AS visitors
    FROM (SELECT *, unnest(range(floor(ts / 300)::BIGINT * 300 + 3600, ts, -300)) AS window_end FROM ($stored_views))
    WHERE item_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY visitors DESC, item_id) AS rank,
    item_id, visitors
FROM counts
QUALIFY rank <= 5
