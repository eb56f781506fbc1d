WITH payments AS (FROM order_events WHERE event_type = 'pay' AND ts IS NOT NULL),
receipts AS (FROM receipt_events WHERE ts IS NOT NULL)
FROM ($reconciled_cases)
