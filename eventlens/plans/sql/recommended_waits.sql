WITH logs AS (
    SELECT 'behavior_events' AS source, seq, ts FROM behavior_events
    UNION ALL SELECT 'web_requests', seq, ts FROM web_requests
    UNION ALL SELECT 'ad_click_events', seq, ts FROM ad_click_events
    UNION ALL SELECT 'login_events', seq, ts FROM login_events
    UNION ALL SELECT 'order_events', seq, ts FROM order_events
    UNION ALL SELECT 'receipt_events', seq, ts FROM receipt_events
    UNION ALL SELECT 'market_events', arrived_ms, floor(ts_ms / 1000)::BIGINT FROM market_events
),
lags AS (
    SELECT source, greatest(ts, max(ts) OVER earlier) - ts AS behind
    FROM logs WHERE ts IS NOT NULL
    WINDOW earlier AS (PARTITION BY source ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
waits AS (
    SELECT *, count(*) OVER (PARTITION BY source ORDER BY behind) AS kept, count(*) OVER (PARTITION BY source) AS total
    FROM lags
)
SELECT source, per_mille::BIGINT AS per_mille, total AS event_count, min(behind) AS wait_seconds, min(kept) AS on_time
FROM waits JOIN unnest([900, 950, 990, 999, 1000]) AS shares (per_mille) ON kept * 1000 >= total * per_mille
GROUP BY ALL
