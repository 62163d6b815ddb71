WITH versions AS (
    SELECT siren, nic, annee, mois, count(*) AS version_count
    FROM (SELECT DISTINCT * EXCLUDE (file_id, loaded_at) FROM raw_etablissements)
    WHERE length(siret) = 14
    GROUP BY ALL
)
SELECT r.siren, r.nic, partition_annee_mois, etablissement_sk, count(*) AS row_count,
       count(DISTINCT file_id) AS file_count, count(DISTINCT siret) AS siret_count, version_count
FROM valid_rows r
JOIN versions v ON r.siren IS NOT DISTINCT FROM v.siren AND r.nic IS NOT DISTINCT FROM v.nic
               AND r.annee = v.annee AND r.mois = v.mois
GROUP BY r.siren, r.nic, partition_annee_mois, etablissement_sk, version_count
HAVING count(*) > 1
