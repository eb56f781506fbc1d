WITH counts AS (
    SELECT window_end, ip, count(*) AS cnt
    FROM (SELECT ip, unnest(range(floor(ts / 5)::BIGINT * 5 + 600, ts, -5)) AS window_end FROM web_requests)
    WHERE ip IS NOT NULL
    GROUP BY ALL
)
SELECT ip, min(window_end) AS first_window_end, max(window_end) AS last_window_end, max(cnt) AS peak_cnt,
    first(window_end ORDER BY cnt DESC, window_end) AS peak_window_end
FROM counts
WHERE cnt >= 100
GROUP BY ip
