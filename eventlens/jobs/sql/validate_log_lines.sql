WITH verdicts AS (
    SELECT seq, verdict FROM ($behavior_lines)
    UNION ALL SELECT seq, verdict FROM ($access_lines)
    UNION ALL SELECT seq, verdict FROM ($ad_click_lines)
    UNION ALL SELECT seq, verdict FROM ($login_lines)
    UNION ALL SELECT seq, verdict FROM ($order_lines)
    UNION ALL SELECT seq, verdict FROM ($receipt_lines)
)
SELECT feed, coalesce(verdict, 'unknown_feed') AS verdict, count(*) AS line_count, min(seq) AS first_seq
FROM log_lines LEFT JOIN verdicts USING (seq)
GROUP BY ALL
