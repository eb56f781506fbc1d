WITH counts AS (
    SELECT floor(ts / 3600)::BIGINT * 3600 + 3600 AS window_end, province, ad_id, count(*) AS cnt
    FROM ($numbered_clicks) WHERE click_no < 100 GROUP BY ALL
)
SELECT window_end, province, row_number() OVER (PARTITION BY window_end, province ORDER BY cnt DESC, ad_id) AS rank,
    ad_id, cnt
FROM counts
QUALIFY rank <= 5
