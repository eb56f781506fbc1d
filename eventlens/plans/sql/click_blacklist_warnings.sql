SELECT user_id, ad_id, day_start, seq, ts, count(*) OVER (PARTITION BY user_id, ad_id, day_start) - 99 AS dropped,
    'User ' || user_id || ' reached 100 clicks on ad ' || ad_id
        || ' and is blacklisted for the rest of the day' AS message
FROM ($numbered_clicks)
QUALIFY click_no = 100
