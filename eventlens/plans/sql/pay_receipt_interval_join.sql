WITH payments AS (FROM order_events WHERE event_type = 'pay'), receipts AS (FROM receipt_events) FROM ($receipt_pairs)
