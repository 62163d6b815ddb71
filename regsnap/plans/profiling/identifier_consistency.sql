SELECT siren, nic, siret,
       CASE WHEN siren IS NULL OR nic IS NULL THEN 'missing'
            WHEN siren NOT SIMILAR TO '[0-9]{9}' OR nic NOT SIMILAR TO '[0-9]{5}'
              OR siret NOT SIMILAR TO '[0-9]{14}' THEN 'malformed'
            WHEN siret <> siren || nic THEN 'mismatch' END AS problem,
       count(*) AS row_count, min(loaded_at) AS first_loaded_at
FROM valid_rows
WHERE problem IS NOT NULL
GROUP BY siren, nic, siret
