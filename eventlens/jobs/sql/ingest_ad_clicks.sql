SELECT seq, user_id, ad_id, province, city, ts FROM ($ad_click_lines) WHERE verdict = 'ok'
