WITH counts AS (
    SELECT floor(ts / 3600)::BIGINT * 3600 + 3600 AS window_end, category_id, item_id, count(*) AS cnt
    FROM ($stored_views)
    WHERE item_id IS NOT NULL AND category_id IS NOT NULL
    GROUP BY ALL
)
SELECT window_end, category_id,
    row_number() OVER (PARTITION BY window_end, category_id ORDER BY cnt DESC, item_id) AS rank,
    item_id, cnt, cnt / sum(cnt) OVER (PARTITION BY window_end, category_id) AS share
FROM counts
QUALIFY rank <= 5
