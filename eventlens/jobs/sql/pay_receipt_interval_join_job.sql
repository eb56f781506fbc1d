WITH payments AS (FROM ($ingest_orders) WHERE event_type = 'pay'), receipts AS ($ingest_receipts)
FROM ($receipt_pairs)
