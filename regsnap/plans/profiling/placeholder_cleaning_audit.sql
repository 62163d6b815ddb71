SELECT column_name, count(row_id) - count(value) AS null_rows,
       count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
       count(*) FILTER (trim(value, ' ') = '[ND]') AS nd_rows,
       count(*) FILTER (cleaned <> value) AS trimmed_rows,
       count(*) FILTER (cleaned = value) AS unchanged_rows,
       count(DISTINCT value) AS distinct_before, count(DISTINCT cleaned) AS distinct_after
FROM (
    VALUES ('statut_diffusion'), ('tranche_effectif'), ('categorie_entreprise'), ('code_postal'),
           ('commune'), ('denomination_unite_legale')
) audited (column_name)
LEFT JOIN (
    SELECT *, nullif(nullif(trim(value, ' '), ''), '[ND]') AS cleaned FROM cells WHERE is_valid
) USING (column_name)
GROUP BY column_name
