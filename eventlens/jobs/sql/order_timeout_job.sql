WITH order_log AS ($ingest_orders) FROM ($create_outcomes)
