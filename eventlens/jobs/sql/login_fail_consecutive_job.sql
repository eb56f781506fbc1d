WITH logins AS ($ingest_logins) FROM ($failure_runs)
