SELECT c.receipt_seq AS seq, c.tx_id, c.pay_channel, c.receipt_ts AS ts, c.receipt_ts - p.ts AS nearest_gap
FROM ($stored_cases) c LEFT JOIN (FROM order_events WHERE event_type = 'pay') p ON p.tx_id = c.tx_id
WHERE outcome = 'receipt_without_pay'
QUALIFY row_number() OVER (PARTITION BY c.receipt_seq ORDER BY abs(c.receipt_ts - p.ts) NULLS LAST, p.ts) = 1
