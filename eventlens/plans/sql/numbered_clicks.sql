-- Every stored click with its day and its number for that user, ad and day.
SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day_start ORDER BY ts, seq) AS click_no
FROM (SELECT *, floor((ts + 28800) / 86400)::BIGINT * 86400 - 28800 AS day_start FROM ad_click_events)
WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
