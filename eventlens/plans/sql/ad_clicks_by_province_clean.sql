WITH clicks AS (FROM ($numbered_clicks) WHERE click_no < 100) FROM ($province_counts)
