WITH items AS (
    SELECT *, row_number() OVER (PARTITION BY tx_id, side ORDER BY ts, seq) AS place
    FROM (
        SELECT if(pay_seq IS NULL, 'receipt', 'pay') AS side, coalesce(pay_seq, receipt_seq) AS seq, tx_id,
            coalesce(pay_ts, receipt_ts) AS ts
        FROM ($stored_cases) WHERE outcome <> 'matched'
    )
)
SELECT i.side, i.seq, i.tx_id, i.ts, if(p.seq IS NULL, 'open', 'cleared') AS status, p.seq AS partner_seq,
    if(p.seq IS NULL, max(i.ts) OVER (), greatest(i.ts, p.ts)) - i.ts AS open_seconds
FROM items i LEFT JOIN items p ON p.tx_id = i.tx_id AND p.place = i.place AND p.side <> i.side
