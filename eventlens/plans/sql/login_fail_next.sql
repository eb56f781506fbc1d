WITH logins AS ($stored_logins) FROM ($failure_pairs) WHERE second_ts - first_ts < 2
