WITH logins AS ($ingest_logins) FROM ($failure_pairs) WHERE second_ts - first_ts < 2
