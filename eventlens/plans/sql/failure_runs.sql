-- Runs of two failures in `logins` in under five seconds.
SELECT user_id, first_seq, second_seq AS last_seq, first_ts, second_ts AS last_ts, 2::BIGINT AS fail_count
FROM ($failure_pairs)
WHERE second_ts - first_ts < 5
