WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts, seq) AS place
    FROM behavior_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
),
viewers AS (SELECT user_id, item_id, min(place) AS viewed_at FROM steps WHERE behavior = 'pv' GROUP BY ALL),
carters AS (
    SELECT user_id, item_id, min(place) AS carted_at FROM steps JOIN viewers USING (user_id, item_id)
    WHERE behavior = 'cart' AND place > viewed_at GROUP BY ALL
),
buyers AS (
    SELECT user_id, item_id, min(place) AS bought_at FROM steps JOIN carters USING (user_id, item_id)
    WHERE behavior = 'buy' AND place > carted_at GROUP BY ALL
)
SELECT item_id, count(*) AS viewed, count(carted_at) AS carted, count(bought_at) AS bought
FROM viewers LEFT JOIN carters USING (user_id, item_id) LEFT JOIN buyers USING (user_id, item_id)
GROUP BY item_id
