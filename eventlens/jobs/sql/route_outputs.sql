SELECT outcome AS output_name, seq, order_id, create_ts, pay_ts FROM ($order_status)
