-- The outcome of each pay in `order_log`, and of each create that nothing follows in time.
WITH steps AS (
    SELECT *, lag(ts) OVER w AS previous_ts, lead(ts) OVER w AS next_ts,
        coalesce(lag(event_type) OVER w = 'create' AND ts - lag(ts) OVER w <= 900, false) AS was_open
    FROM order_log
    WHERE event_type IN ('create', 'pay')
    WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq)
)
SELECT seq, order_id, 'paid' AS outcome, previous_ts AS create_ts, ts AS pay_ts
FROM steps WHERE event_type = 'pay' AND was_open
UNION ALL
SELECT seq, order_id, 'pay_without_open_order', NULL, ts FROM steps WHERE event_type = 'pay' AND NOT was_open
UNION ALL
SELECT seq, order_id, 'no_pay', ts, NULL FROM steps WHERE event_type = 'create' AND coalesce(next_ts - ts > 900, true)
