-- Failures in `logins` that arrived one after the other, at most two seconds apart.
SELECT user_id, seq AS first_seq, lead(seq) OVER w AS second_seq, ts AS first_ts, lead(ts) OVER w AS second_ts
FROM logins
WINDOW w AS (PARTITION BY user_id ORDER BY seq)
QUALIFY event_type = 'fail' AND lead(event_type) OVER w = 'fail' AND abs(second_ts - ts) <= 2
