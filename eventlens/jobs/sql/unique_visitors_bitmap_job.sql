WITH views AS (FROM ($ingest_user_behavior) WHERE behavior = 'pv') FROM ($marked_positions)
