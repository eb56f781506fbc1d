SELECT seq, item_id, behavior,
    make_timestamp(if(ts BETWEEN -62135596800 AND 253402300799, ts, NULL) * 1000000) AS event_time
FROM behavior_events
WHERE ts IS NOT NULL
