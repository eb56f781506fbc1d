-- Distinct bitmap positions per hour over `views`. Modulo 32^6, only an id's last six characters are left.
WITH visits AS (SELECT DISTINCT floor(ts / 3600)::BIGINT * 3600 + 3600 AS window_end, user_id FROM views),
positions AS (
    SELECT window_end, user_id,
        sum(ascii(reverse(user_id::VARCHAR)[place + 1])::BIGINT << (5 * place)) % (1 << 30) AS bit
    FROM (SELECT *, unnest(range(least(6, length(user_id::VARCHAR)))) AS place FROM visits WHERE user_id IS NOT NULL)
    GROUP BY ALL
)
SELECT window_end, count(DISTINCT bit) AS cnt FROM positions GROUP BY ALL
