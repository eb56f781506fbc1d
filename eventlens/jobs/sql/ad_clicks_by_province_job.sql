WITH clicks AS ($ingest_ad_clicks) FROM ($province_counts)
