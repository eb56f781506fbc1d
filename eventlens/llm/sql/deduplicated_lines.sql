WITH lines AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
           list_distinct(regexp_extract_all(lower(line), '[^ \t\r]+')) AS words
    FROM (
        SELECT doc_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    )
), tokens AS MATERIALIZED (
    SELECT place, len(words) AS size, unnest(words) AS word FROM lines
), removed AS (
    SELECT later.place
    FROM tokens later JOIN tokens earlier USING (word)
    WHERE earlier.place < later.place
        AND 100 * least(later.size, earlier.size) >= 80 * greatest(later.size, earlier.size)
    GROUP BY later.place, later.size, earlier.place, earlier.size
    HAVING 100 * count(*) >= 80 * (later.size + earlier.size - count(*))
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (place NOT IN (FROM removed)), '') AS text
    FROM lines
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, length(documents.text) - length(cleaned.text) AS chars_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
