WITH erased AS (
    SELECT siren_concerne, max(effectue_le) AS erased_at
    FROM audit_log
    WHERE action = 'ANONYMISATION' AND statut = 'SUCCES' AND siren_concerne IS NOT NULL
    GROUP BY siren_concerne
),
judged AS (
    SELECT siren, loaded_at, clean.postcode <> '[EFFACE]' OR clean.name <> '[EFFACE]' AS exposed
    FROM raw_rows
)
SELECT siren_concerne, erased_at, count(siren) AS raw_rows,
       count(*) FILTER (exposed) AS exposed_rows,
       count(*) FILTER (exposed AND loaded_at > erased_at) AS exposed_since,
       exposed_rows = 0 AS verified
FROM erased LEFT JOIN judged ON siren = siren_concerne
GROUP BY siren_concerne, erased_at
