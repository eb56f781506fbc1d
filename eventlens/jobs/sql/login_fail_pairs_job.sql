WITH logins AS ($ingest_logins) FROM ($arriving_failure_pairs)
