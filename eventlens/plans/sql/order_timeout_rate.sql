WITH order_log AS ($stored_orders)
SELECT floor(create_ts / 3600)::BIGINT * 3600 + 3600 AS window_end,
    count(*) FILTER (outcome = 'paid') AS paid, count(*) FILTER (outcome = 'timeout') AS timed_out,
    count(*) FILTER (outcome = 'timeout') / count(*) AS timeout_rate, avg(pay_ts - create_ts) AS mean_pay_seconds
FROM ($create_outcomes)
GROUP BY window_end
