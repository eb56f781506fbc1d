SELECT user_id, count(*) AS offences, count(DISTINCT ad_id) AS ad_count, count(DISTINCT day_start) AS day_count,
    min(ts) AS first_ts, max(ts) AS last_ts, sum(dropped)::BIGINT AS dropped
FROM ($click_blacklist_warnings)
GROUP BY user_id
