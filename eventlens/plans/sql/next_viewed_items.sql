WITH steps AS (
    SELECT item_id, lead(item_id) OVER w AS next_item_id, lead(ts) OVER w - ts AS gap
    FROM ($stored_views)
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
),
moves AS (
    SELECT item_id, next_item_id, count(*) AS cnt FROM steps WHERE item_id <> next_item_id AND gap < 1800 GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY cnt DESC, next_item_id) AS rank, next_item_id, cnt
FROM moves
QUALIFY rank <= 5
