WITH visits AS (
    SELECT DISTINCT user_id, floor((ts + 28800) / 86400)::BIGINT * 86400 - 28800 AS day_start
    FROM ($stored_views) WHERE user_id IS NOT NULL
),
cohorts AS (SELECT user_id, min(day_start) AS cohort_start FROM visits GROUP BY ALL),
sizes AS (SELECT cohort_start, count(*) AS size FROM cohorts GROUP BY ALL)
SELECT cohort_start, (day_start - cohort_start) // 86400 AS day_offset, count(*) AS visitors, count(*) / size AS share
FROM visits JOIN cohorts USING (user_id) JOIN sizes USING (cohort_start)
GROUP BY cohort_start, day_start, size
