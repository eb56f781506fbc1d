SELECT window_end, url, count(*) AS cnt
FROM (
    SELECT url, unnest(range(floor(ts / 5)::BIGINT * 5 + 600, ts, -5)) AS window_end
    FROM web_requests WHERE method = 'GET'
)
WHERE url IS NOT NULL
GROUP BY ALL
