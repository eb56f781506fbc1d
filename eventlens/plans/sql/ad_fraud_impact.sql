SELECT day_start, ad_id, count(*) FILTER (click_no < 100) AS passed, count(*) FILTER (click_no >= 100) AS dropped,
    count(DISTINCT user_id) AS clickers, count(*) FILTER (click_no = 100) AS blacklisted,
    count(*) FILTER (click_no >= 100) / count(*) AS dropped_share
FROM ($numbered_clicks)
GROUP BY day_start, ad_id
