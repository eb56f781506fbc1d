WITH clicks AS (
    FROM ($ingest_ad_clicks)
    QUALIFY row_number() OVER (PARTITION BY user_id, ad_id, (ts + 28800) // 86400 ORDER BY ts, seq) < 100
)
FROM ($province_counts)
