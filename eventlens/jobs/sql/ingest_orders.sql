SELECT seq, order_id, event_type, tx_id, ts FROM ($order_lines) WHERE verdict = 'ok'
