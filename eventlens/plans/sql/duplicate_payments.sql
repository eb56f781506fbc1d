SELECT order_id, count(DISTINCT p.tx_id) AS tx_count, count(DISTINCT r.tx_id) AS received_count,
    min(p.ts) AS first_pay_ts, max(p.ts) AS last_pay_ts
FROM ($stored_orders) p LEFT JOIN receipt_events r ON r.tx_id = p.tx_id
WHERE event_type = 'pay' AND p.tx_id IS NOT NULL
GROUP BY order_id
HAVING tx_count >= 2
