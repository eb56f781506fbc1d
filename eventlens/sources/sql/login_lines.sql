-- The lines of the 'login' feed with their fields and verdict.
SELECT *,
    CASE WHEN coalesce(line, '') = '' THEN 'blank'
        WHEN len(f) < 4 THEN 'short'
        WHEN user_id IS NULL THEN 'bad_id'
        WHEN ts BETWEEN 1 AND 9999999999 THEN 'ok'
        ELSE 'bad_time' END AS verdict
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
        nullif(f[2], '') AS ip,
        nullif(f[3], '') AS event_type,
        CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS ts
    FROM (SELECT *, string_split(line, ',') AS f FROM log_lines WHERE feed = 'login')
)
