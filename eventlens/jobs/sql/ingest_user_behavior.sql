SELECT seq, user_id, item_id, category_id, behavior, ts FROM ($behavior_lines) WHERE verdict = 'ok'
