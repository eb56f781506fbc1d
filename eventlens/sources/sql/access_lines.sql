-- The lines of the 'access' feed with their fields and verdict.
WITH split AS (SELECT *, string_split(line, ' ') AS f FROM log_lines WHERE feed = 'access'),
timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN epoch(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S'))::BIGINT END AS local_time,
        CASE WHEN regexp_full_match(f[5], '[+-][0-9]{2}[0-5][0-9]')
            THEN (TRY_CAST(f[5][2:3] AS BIGINT) * 3600 + TRY_CAST(f[5][4:5] AS BIGINT) * 60) * if(f[5][1] = '-', -1, 1)
            END AS utc_offset
    FROM split
),
typed AS (
    SELECT *, nullif(f[1], '') AS ip, nullif(f[2], '') AS user_id, nullif(f[6], '') AS method, nullif(f[7], '') AS url,
        CASE WHEN abs(utc_offset) <= 18 * 3600 THEN local_time - utc_offset END AS ts
    FROM timed
)
SELECT *,
    CASE WHEN coalesce(line, '') = '' THEN 'blank'
        WHEN len(f) < 7 THEN 'short'
        WHEN ts BETWEEN 1 AND 9999999999 THEN 'ok'
        ELSE 'bad_time' END AS verdict
FROM typed
