SELECT window_end, ip, count(DISTINCT user_id) FILTER (event_type = 'fail') AS failed_users,
    count(*) FILTER (event_type = 'fail') AS failures, count(*) FILTER (event_type = 'success') AS successes
FROM (SELECT *, unnest(range(floor(ts / 300)::BIGINT * 300 + 600, ts, -300)) AS window_end FROM ($stored_logins))
WHERE ip IS NOT NULL
GROUP BY window_end, ip
HAVING failed_users >= 5
