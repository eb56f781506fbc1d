SELECT seq, ip, user_id, ts, method, url FROM ($access_lines) WHERE verdict = 'ok'
