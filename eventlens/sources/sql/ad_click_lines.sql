-- The lines of the 'ad_click' feed with their fields and verdict.
SELECT *,
    CASE WHEN coalesce(line, '') = '' THEN 'blank'
        WHEN len(f) < 5 THEN 'short'
        WHEN user_id IS NULL OR ad_id IS NULL THEN 'bad_id'
        WHEN ts BETWEEN 1 AND 9999999999 THEN 'ok'
        ELSE 'bad_time' END AS verdict
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
        CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ad_id,
        nullif(f[3], '') AS province,
        nullif(f[4], '') AS city,
        CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS ts
    FROM (SELECT *, string_split(line, ',') AS f FROM log_lines WHERE feed = 'ad_click')
)
