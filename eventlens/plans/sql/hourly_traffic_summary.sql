WITH hourly AS (SELECT *, floor(ts / 3600)::BIGINT * 3600 + 3600 AS window_end FROM ($stored_views)),
totals AS (
    SELECT window_end, count(*) AS views, count(DISTINCT user_id) AS visitors, count(DISTINCT item_id) AS viewed_items
    FROM hourly GROUP BY ALL
),
leaders AS (
    FROM (SELECT window_end, item_id, count(*) AS cnt FROM hourly WHERE item_id IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) = 1
)
SELECT totals.*, item_id AS top_item_id, cnt / views AS top_item_share
FROM totals LEFT JOIN leaders USING (window_end)
