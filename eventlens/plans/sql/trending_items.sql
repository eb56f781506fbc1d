WITH counts AS ($item_view_counts),
rises AS (
    SELECT later.*, coalesce(earlier.cnt, 0) AS previous_cnt, later.cnt - coalesce(earlier.cnt, 0) AS rise
    FROM counts later
    LEFT JOIN counts earlier ON earlier.item_id = later.item_id AND earlier.window_end = later.window_end - 3600
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY rise DESC, item_id) AS rank,
    item_id, cnt, previous_cnt, rise
FROM rises
WHERE rise > 0
QUALIFY rank <= 5
