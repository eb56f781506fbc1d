-- The bursts in `logins`, found by stepping from each burst to the first failure after it.
WITH RECURSIVE numbered AS (
    SELECT user_id, ts, coalesce(event_type = 'fail', false) AS failed,
        row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS place
    FROM logins
),
failures AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY place) AS fail_no FROM numbered WHERE failed),
if_started AS (
    SELECT f.user_id, f.fail_no, f.ts AS first_ts, max(e.ts) AS last_ts, bool_and(e.failed) AS stands,
        coalesce(min(e.place) FILTER (NOT e.failed) - f.place, count(*)) AS fail_count
    FROM failures f JOIN numbered e ON e.user_id = f.user_id AND e.place >= f.place AND e.ts <= f.ts + 2
    GROUP BY f.user_id, f.fail_no, f.ts, f.place
),
started AS (
    FROM if_started WHERE fail_no = 1
    UNION ALL
    SELECT later.* FROM started earlier
    JOIN if_started later ON later.user_id = earlier.user_id AND later.fail_no = earlier.fail_no + earlier.fail_count
)
SELECT user_id, first_ts, last_ts, fail_count FROM started WHERE stands AND fail_count >= 2
