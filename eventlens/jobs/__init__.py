"""Jobs that read a feed and keep outputs up to date, live or as a backfill."""
