WITH logins AS ($stored_logins) FROM ($failure_bursts)
