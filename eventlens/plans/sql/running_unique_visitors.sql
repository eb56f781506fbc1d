WITH views AS (
    SELECT *, row_number() OVER (PARTITION BY window_end, user_id ORDER BY ts, seq) AS view_no
    FROM (SELECT *, floor(ts / 3600)::BIGINT * 3600 + 3600 AS window_end FROM ($stored_views))
    WHERE user_id IS NOT NULL
)
SELECT seq, window_end, count(*) FILTER (view_no = 1) OVER (PARTITION BY window_end ORDER BY ts, seq) AS cnt
FROM views
