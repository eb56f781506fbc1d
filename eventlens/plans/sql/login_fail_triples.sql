SELECT user_id, seq AS first_seq, ts AS first_ts, max(ts) OVER w AS last_ts,
    string_agg(seq, ',') OVER w AS event_seqs, count(DISTINCT ip) OVER w AS ip_count
FROM ($stored_logins)
WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
QUALIFY count(*) FILTER (event_type = 'fail') OVER w = 3 AND last_ts - ts < 5
