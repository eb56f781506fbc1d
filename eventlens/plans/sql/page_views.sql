SELECT floor(ts / 3600)::BIGINT * 3600 + 3600 AS window_end, count(*) AS cnt FROM ($stored_views) GROUP BY ALL
