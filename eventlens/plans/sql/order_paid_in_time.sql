WITH order_log AS ($stored_orders)
SELECT create_seq, order_id, create_ts, pay_ts FROM ($create_outcomes) WHERE outcome = 'paid'
