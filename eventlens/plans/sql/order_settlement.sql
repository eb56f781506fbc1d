WITH order_log AS ($stored_orders),
creates AS (
    FROM order_log WHERE event_type = 'create' QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) = 1
),
paid AS (
    SELECT c.order_id, c.ts AS create_ts, p.ts AS pay_ts, p.tx_id
    FROM creates c
    LEFT JOIN (FROM order_log WHERE event_type = 'pay') p ON p.order_id = c.order_id AND (p.ts, p.seq) > (c.ts, c.seq)
    QUALIFY row_number() OVER (PARTITION BY c.order_id ORDER BY p.ts, p.seq) = 1
),
received AS (
    SELECT o.*, min(r.ts) AS receipt_ts
    FROM paid o LEFT JOIN receipt_events r ON r.tx_id = o.tx_id AND r.ts BETWEEN o.pay_ts - 3 AND o.pay_ts + 5
    GROUP BY ALL
)
SELECT order_id,
    CASE WHEN pay_ts IS NULL THEN 'unpaid' WHEN pay_ts - create_ts >= 900 THEN 'paid_late'
        WHEN receipt_ts IS NULL THEN 'no_receipt' ELSE 'settled' END AS status,
    create_ts, pay_ts, tx_id, receipt_ts
FROM received
