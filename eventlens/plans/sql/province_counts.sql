-- The rows of `clicks` per province over the last hour, every five seconds.
SELECT window_end, province, count(*) AS cnt
FROM (SELECT province, unnest(range(floor(ts / 5)::BIGINT * 5 + 3600, ts, -5)) AS window_end FROM clicks)
GROUP BY ALL
