-- Every row of `payments` with every row of `receipts` for its transaction from -3 to 5 seconds away.
SELECT p.tx_id, p.seq AS pay_seq, p.order_id, p.ts AS pay_ts, r.seq AS receipt_seq, r.pay_channel, r.ts AS receipt_ts
FROM payments p JOIN receipts r ON r.tx_id = p.tx_id AND r.ts - p.ts BETWEEN -3 AND 5
