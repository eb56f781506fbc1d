WITH sign_ins AS (
    FROM (SELECT false AS is_live, * FROM login_events UNION ALL SELECT true, * FROM ($ingest_logins))
    WHERE event_type = 'success' AND user_id IS NOT NULL AND ip IS NOT NULL
),
firsts AS (FROM sign_ins QUALIFY row_number() OVER (PARTITION BY user_id, ip ORDER BY is_live, ts, seq) = 1)
SELECT seq, user_id, ip, ts, row_number() OVER (PARTITION BY user_id ORDER BY is_live, ts, seq) - 1 AS known_ips
FROM firsts
QUALIFY is_live AND known_ips > 0
