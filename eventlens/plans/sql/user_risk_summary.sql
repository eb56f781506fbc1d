WITH signals AS (
    SELECT user_id, second_ts AS ts, true AS is_login FROM ($login_fail_next)
    UNION ALL
    SELECT user_id, ts, false FROM ($numbered_clicks) WHERE click_no = 100
)
SELECT user_id, floor((ts + 28800) / 86400)::BIGINT * 86400 - 28800 AS day_start,
    count(*) FILTER (is_login) AS login_alerts, count(*) FILTER (NOT is_login) AS click_warnings,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM signals
GROUP BY user_id, day_start
