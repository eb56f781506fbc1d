-- `payments` and `receipts` paired one to one, by walking through each transaction's rows in order.
WITH RECURSIVE entries AS (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts, is_receipt, seq) AS place
    FROM (
        SELECT tx_id, seq, ts, false AS is_receipt FROM payments
        UNION ALL
        SELECT tx_id, seq, ts, true FROM receipts
    )
    WHERE tx_id IS NOT NULL
),
walk AS (
    SELECT *, NULL::BIGINT AS partner FROM entries WHERE place = 1
    UNION ALL
    SELECT e.*,
        CASE WHEN w.partner IS NULL AND w.is_receipt <> e.is_receipt
            AND if(e.is_receipt, e.ts - w.ts, w.ts - e.ts) BETWEEN -3 AND 5 THEN w.seq END
    FROM walk w JOIN entries e ON e.tx_id = w.tx_id AND e.place = w.place + 1
),
matches AS (
    SELECT if(is_receipt, partner, seq) AS pay_seq, if(is_receipt, seq, partner) AS receipt_seq
    FROM walk WHERE partner IS NOT NULL
)
SELECT CASE WHEN r.seq IS NULL THEN 'pay_without_receipt' WHEN p.seq IS NULL THEN 'receipt_without_pay'
        ELSE 'matched' END AS outcome,
    coalesce(p.tx_id, r.tx_id) AS tx_id, p.seq AS pay_seq, p.order_id, p.ts AS pay_ts,
    r.seq AS receipt_seq, r.pay_channel, r.ts AS receipt_ts
FROM payments p LEFT JOIN matches m ON m.pay_seq = p.seq FULL JOIN receipts r ON r.seq = m.receipt_seq
