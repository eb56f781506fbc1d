SELECT * FROM behavior_events WHERE behavior = 'pv' AND ts IS NOT NULL
