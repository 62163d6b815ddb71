WITH units AS (SELECT siren, count(*) AS raw_rows FROM raw_etablissements GROUP BY siren),
asked AS (
    SELECT *, regexp_replace(siren, '[^0-9]', '', 'g') AS digits,
           (requested_at + INTERVAL 1 MONTH)::DATE AS due_on
    FROM privacy_requests
)
SELECT request_id, kind, asked.siren,
       CASE WHEN typed.siren IS NOT NULL THEN 'found'
            WHEN tidied.siren IS NOT NULL THEN 'misspelt'
            ELSE 'unknown' END AS finding,
       coalesce(typed.siren, tidied.siren) AS matched_siren,
       coalesce(typed.raw_rows, tidied.raw_rows, 0) AS raw_rows,
       due_on, due_on < DATE '2026-08-05' AS overdue
FROM asked
LEFT JOIN units typed ON typed.siren = asked.siren
LEFT JOIN units tidied ON tidied.siren = lpad(digits, 9, '0') AND length(digits) BETWEEN 1 AND 9
