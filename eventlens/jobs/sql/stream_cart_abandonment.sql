SELECT seq, user_id, item_id, ts AS cart_ts, ts + 900 AS deadline
FROM behavior_events c
WHERE behavior = 'cart' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
    AND NOT EXISTS (
        FROM behavior_events b
        WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id
            AND (b.ts > c.ts OR (b.ts = c.ts AND b.seq > c.seq)) AND b.ts < c.ts + 900
    )
