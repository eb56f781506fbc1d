-- Failures in `logins` that are adjacent in event time, however far apart.
SELECT user_id, seq AS first_seq, lead(seq) OVER w AS second_seq, ts AS first_ts, lead(ts) OVER w AS second_ts
FROM logins
WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
QUALIFY event_type = 'fail' AND lead(event_type) OVER w = 'fail'
