SELECT seq, user_id, ip, event_type, ts FROM ($login_lines) WHERE verdict = 'ok'
