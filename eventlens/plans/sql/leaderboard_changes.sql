WITH board AS (SELECT window_end, rank, item_id FROM ($hot_items)),
earlier AS (SELECT window_end + 300 AS window_end, rank, item_id FROM board)
SELECT *, true AS is_add FROM (FROM board EXCEPT FROM earlier)
UNION ALL
SELECT *, false FROM (FROM earlier EXCEPT FROM board)
