WITH alerts AS (
    SELECT user_id, 'burst' AS kind FROM ($login_fail_bursts)
    UNION ALL SELECT user_id, 'arrival' FROM ($login_fail_pairs)
    UNION ALL SELECT user_id, 'next' FROM ($login_fail_next)
    UNION ALL SELECT user_id, 'loop' FROM ($login_fail_consecutive)
)
SELECT user_id, count(*) FILTER (kind = 'burst') AS bursts, count(*) FILTER (kind = 'arrival') AS arrival_pairs,
    count(*) FILTER (kind = 'next') AS next_pairs, count(*) FILTER (kind = 'loop') AS loop_pairs
FROM alerts
GROUP BY user_id
