SELECT c.pay_seq AS seq, c.order_id, c.tx_id, c.pay_ts AS ts, r.ts - c.pay_ts AS nearest_gap
FROM ($stored_cases) c LEFT JOIN receipt_events r ON r.tx_id = c.tx_id
WHERE outcome = 'pay_without_receipt'
QUALIFY row_number() OVER (PARTITION BY c.pay_seq ORDER BY abs(r.ts - c.pay_ts) NULLS LAST, r.ts) = 1
