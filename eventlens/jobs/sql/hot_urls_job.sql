WITH requests AS ($ingest_access_log)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rank, url, cnt
FROM ($revisable_url_counts)
QUALIFY rank <= 5
