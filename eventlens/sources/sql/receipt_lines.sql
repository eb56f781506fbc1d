-- The lines of the 'receipt' feed with their fields and verdict.
SELECT *,
    CASE WHEN coalesce(line, '') = '' THEN 'blank'
        WHEN len(f) < 3 THEN 'short'
        WHEN ts BETWEEN 1 AND 9999999999 THEN 'ok'
        ELSE 'bad_time' END AS verdict
FROM (
    SELECT *,
        nullif(f[1], '') AS tx_id,
        nullif(f[2], '') AS pay_channel,
        CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS ts
    FROM (SELECT *, string_split(line, ',') AS f FROM log_lines WHERE feed = 'receipt')
)
