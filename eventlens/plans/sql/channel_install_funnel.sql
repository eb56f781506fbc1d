WITH clicks AS (
    SELECT channel, user_id, min(ts_ms) AS clicked_at FROM market_events
    WHERE behavior = 'CLICK' AND channel IS NOT NULL AND user_id IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL
),
downloads AS (
    SELECT channel, user_id, min(ts_ms) AS downloaded_at FROM market_events JOIN clicks USING (channel, user_id)
    WHERE behavior = 'DOWNLOAD' AND ts_ms >= clicked_at GROUP BY ALL
),
installs AS (
    SELECT channel, user_id, min(ts_ms) AS installed_at FROM market_events JOIN downloads USING (channel, user_id)
    WHERE behavior = 'INSTALL' AND ts_ms >= downloaded_at GROUP BY ALL
),
uninstalls AS (
    SELECT channel, user_id, min(ts_ms) AS uninstalled_at FROM market_events JOIN installs USING (channel, user_id)
    WHERE behavior = 'UNINSTALL' AND ts_ms >= installed_at GROUP BY ALL
)
SELECT channel, count(*) AS clicked, count(downloaded_at) AS downloaded, count(installed_at) AS installed,
    count(uninstalled_at) AS uninstalled, count(installed_at) / count(*) AS install_rate
FROM clicks
LEFT JOIN downloads USING (channel, user_id)
LEFT JOIN installs USING (channel, user_id)
LEFT JOIN uninstalls USING (channel, user_id)
GROUP BY channel
