WITH logs AS (
    SELECT 'behavior_events' AS source, 0 AS delay, seq, ts FROM behavior_events
    UNION ALL SELECT 'web_requests', 2, seq, ts FROM web_requests
    UNION ALL SELECT 'ad_click_events', 0, seq, ts FROM ad_click_events
    UNION ALL SELECT 'login_events', 5, seq, ts FROM login_events
    UNION ALL SELECT 'order_events', 0, seq, ts FROM order_events
    UNION ALL SELECT 'receipt_events', 0, seq, ts FROM receipt_events
),
lags AS (SELECT *, max(ts) OVER (PARTITION BY source ORDER BY seq) - ts AS behind FROM logs WHERE ts IS NOT NULL)
SELECT source, count(*) AS event_count, count(*) FILTER (behind > 0) AS out_of_order,
    count(*) FILTER (behind > delay) AS beyond_delay, max(behind) AS max_lag
FROM lags
GROUP BY source
