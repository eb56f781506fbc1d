WITH gaps AS (
    SELECT r.pay_channel, r.ts - p.ts AS gap
    FROM receipt_events r LEFT JOIN order_events p ON p.tx_id = r.tx_id AND p.event_type = 'pay'
    WHERE r.ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY abs(r.ts - p.ts) NULLS LAST, p.ts) = 1
),
channels AS (
    SELECT pay_channel, count(*) AS receipts, count(*) FILTER (gap IS NULL) AS no_payment,
        count(*) FILTER (gap < -3) AS early, count(*) FILTER (gap BETWEEN -3 AND 5) AS in_bounds,
        count(*) FILTER (gap > 5) AS late, list(gap ORDER BY gap) FILTER (gap IS NOT NULL) AS g
    FROM gaps GROUP BY pay_channel
)
SELECT * EXCLUDE (g), g[1] AS min_gap, g[(len(g) + 99) // 100] AS gap_p01, g[(5 * len(g) + 99) // 100] AS gap_p05,
    g[(50 * len(g) + 99) // 100] AS gap_p50, g[(95 * len(g) + 99) // 100] AS gap_p95,
    g[(99 * len(g) + 99) // 100] AS gap_p99, g[-1] AS max_gap
FROM channels
