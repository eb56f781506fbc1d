WITH order_log AS ($stored_orders)
SELECT create_seq, order_id, create_ts, create_ts + 900 AS deadline FROM ($create_outcomes) WHERE outcome = 'timeout'
