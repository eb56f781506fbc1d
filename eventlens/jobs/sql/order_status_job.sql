WITH order_log AS ($ingest_orders) FROM ($order_outcomes)
