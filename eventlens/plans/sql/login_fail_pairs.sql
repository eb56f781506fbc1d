WITH logins AS ($stored_logins) FROM ($arriving_failure_pairs)
