SELECT seq, user_id, ad_id, ts, click_no, if(click_no < 100, 'pass', 'drop') AS outcome FROM ($numbered_clicks)
