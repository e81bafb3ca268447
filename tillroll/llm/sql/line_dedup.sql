-- Every document without the lines that ten or more sources have.
WITH lines AS (
    SELECT doc_id, source, place, line, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), judged AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 10 AS is_boilerplate FROM lines
)
SELECT doc_id, count(place) AS n_lines, count(*) FILTER (is_boilerplate) AS n_removed,
    CASE WHEN count(place) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), '') END AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
