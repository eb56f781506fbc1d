SELECT seq, tx_id, pay_channel, ts FROM ($receipt_lines) WHERE verdict = 'ok'
