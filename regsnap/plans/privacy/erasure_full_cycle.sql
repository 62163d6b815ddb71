WITH staged AS (
    SELECT stage, annee, mois,
           coalesce(length(siret) = 14 AND annee <> 1900 AND mois BETWEEN 1 AND 12, false) AS in_fact,
           asked IS NOT NULL AS requested,
           stage <> 'before' AND requested AND coalesce(statut_diffusion <> 'P', false) AS erased,
           trim(denomination_unite_legale, ' ') NOT IN ('', '[ND]', '[EFFACE]')
               OR trim(code_postal, ' ') NOT IN ('', '[ND]', '[EFFACE]') AS shown,
           etat_admin_etab = 'Actif' AND trim(statut_diffusion, ' ') = 'O'
               AND trim(commune, ' ') NOT IN ('', '[ND]') AS counted
    FROM (FROM raw_etablissements UNION ALL BY NAME FROM appended_rows)
         LEFT JOIN (SELECT DISTINCT siren AS asked FROM erasure_requests) ON siren = asked,
         unnest(['before', 'erased', 'reloaded']) AS stages(stage)
    WHERE stage = 'reloaded' OR delivery IS NULL
)
SELECT stage, annee, mois, count(*) AS raw_rows,
       count(*) FILTER (requested AND shown AND NOT erased) AS raw_exposed,
       count(*) FILTER (in_fact) AS fact_rows,
       count(*) FILTER (in_fact AND requested AND shown AND stage = 'before') AS fact_exposed,
       count(*) FILTER (in_fact AND counted AND NOT erased) AS mart_establishments
FROM staged
GROUP BY stage, annee, mois
