SELECT * FROM behavior_events WHERE behavior = 'pv'
