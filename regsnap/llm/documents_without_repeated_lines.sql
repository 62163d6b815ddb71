WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, line_no, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM lines WHERE trimmed <> ''
), ahead AS (
    SELECT doc_id, line_no, list(line_no) OVER along AS numbers, list(trimmed) OVER along AS texts
    FROM filled WINDOW along AS (
        PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
    )
), runs AS (
    SELECT doc_id, line_no, numbers[n] AS last_no, texts[1:n] AS run
    FROM ahead, range(1, 4) AS sizes(n) WHERE n <= len(texts)
), later AS (
    FROM runs
    WHERE len(run) = 3 OR length(array_to_string(run, '')) >= 40
       OR len(string_split_regex(array_to_string(run, ' '), '[ \t\v\f\r]+')) >= 4
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, line_no) > 1
), judged AS (
    SELECT doc_id, line_no, line, removed IS NOT NULL AS goes,
           goes AND NOT lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY line_no) AS opens
    FROM lines LEFT JOIN (
        SELECT DISTINCT doc_id, unnest(range(line_no, last_no + 1)) AS line_no, true AS removed
        FROM later
    ) USING (doc_id, line_no)
)
SELECT doc_id, count(*) FILTER (goes) AS n_removed_lines, count(*) FILTER (opens) AS n_runs,
       CASE WHEN count(line) > 0 THEN
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '')
       END AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
