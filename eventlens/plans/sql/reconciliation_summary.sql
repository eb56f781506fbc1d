SELECT floor((coalesce(pay_ts, receipt_ts) + 28800) / 86400)::BIGINT * 86400 - 28800 AS day_start,
    pay_channel, outcome, count(*) AS cnt
FROM ($stored_cases)
GROUP BY ALL
