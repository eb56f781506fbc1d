-- A run of failures shares its run_no with the event that ends it.
WITH logins AS (
    SELECT *, count(*) FILTER (event_type IS DISTINCT FROM 'fail')
        OVER (PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run_no
    FROM ($stored_logins)
),
failures AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id, run_no ORDER BY ts) AS gap FROM logins WHERE event_type = 'fail'
),
runs AS (
    SELECT user_id, run_no, count(*) AS fail_count, min(ts) AS first_fail_ts, max(ts) AS last_fail_ts
    FROM failures GROUP BY user_id, run_no HAVING min(gap) < 2
),
successes AS (
    SELECT *, ip IS NOT NULL AND row_number() OVER (PARTITION BY user_id, ip ORDER BY ts, seq) > 1 AS known_ip
    FROM logins WHERE event_type = 'success'
)
SELECT seq, user_id, ts, ip, fail_count, first_fail_ts, known_ip
FROM successes JOIN runs USING (user_id, run_no)
WHERE ts - last_fail_ts <= 60
