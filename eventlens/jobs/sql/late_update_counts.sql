WITH requests AS (FROM web_requests) FROM ($revisable_url_counts) WHERE revisions > 0
