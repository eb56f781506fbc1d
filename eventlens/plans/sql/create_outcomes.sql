-- Each create in `order_log` as paid or timed out.
SELECT c.seq AS create_seq, c.order_id, if(min(p.ts) IS NULL, 'timeout', 'paid') AS outcome,
    c.ts AS create_ts, min(p.ts) AS pay_ts
FROM order_log c
LEFT JOIN (FROM order_log WHERE event_type = 'pay') p
    ON p.order_id = c.order_id AND (p.ts, p.seq) > (c.ts, c.seq) AND p.ts < c.ts + 900
WHERE c.event_type = 'create'
GROUP BY c.seq, c.order_id, c.ts
