WITH blacklist AS (SELECT DISTINCT user_id, day_start, true AS listed FROM ($numbered_clicks) WHERE click_no = 100),
dated AS (SELECT *, floor((ts + 28800) / 86400)::BIGINT * 86400 - 28800 AS day_start FROM ($stored_views))
SELECT floor(ts / 3600)::BIGINT * 3600 + 3600 AS window_end, count(*) AS views, count(DISTINCT user_id) AS visitors,
    count(*) FILTER (listed IS NULL) AS clean_views, count(DISTINCT user_id) FILTER (listed IS NULL) AS clean_visitors
FROM dated LEFT JOIN blacklist USING (user_id, day_start)
WHERE user_id IS NOT NULL
GROUP BY window_end
