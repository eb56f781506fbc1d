WITH steps AS (FROM ($stored_orders) WHERE event_type IN ('create', 'pay')),
instants AS (
    SELECT DISTINCT order_id, minute_ts
    FROM (SELECT order_id, unnest(range(ceil(ts / 60)::BIGINT * 60, ts + 900, 60)) AS minute_ts FROM steps)
),
latest AS (
    FROM instants JOIN steps USING (order_id)
    WHERE ts <= minute_ts
    QUALIFY row_number() OVER (PARTITION BY order_id, minute_ts ORDER BY ts DESC, seq DESC) = 1
)
SELECT minute_ts, count(*) AS open_orders FROM latest WHERE event_type = 'create' AND minute_ts - ts < 900 GROUP BY ALL
