WITH clicks AS (FROM ad_click_events) FROM ($province_counts)
