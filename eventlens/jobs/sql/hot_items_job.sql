WITH counts AS (
    SELECT window_end, item_id, count(*) AS cnt
    FROM (
        SELECT *, unnest(range(floor(ts / 300)::BIGINT * 300 + 3600, ts, -300)) AS window_end
        FROM ($ingest_user_behavior)
    )
    WHERE behavior = 'pv'
    GROUP BY ALL
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank, item_id, cnt
FROM counts
QUALIFY rank <= 5
