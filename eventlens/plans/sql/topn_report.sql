WITH dated AS (
    SELECT *, make_timestamp(if(window_end BETWEEN -62135596800 AND 253402300799, window_end, NULL) * 1000000) AS moment
    FROM ($hot_items)
)
SELECT window_end,
    repeat('-', 16) || coalesce(strftime(moment, '%Y-%m-%d %H:%M:%S'), window_end::VARCHAR) || '.0' || repeat('-', 16)
        || chr(10)
    || string_agg('Top' || rank || ' ItemId:' || item_id || ' Count:' || cnt || chr(10), '' ORDER BY rank) AS report
FROM dated
GROUP BY window_end, moment
