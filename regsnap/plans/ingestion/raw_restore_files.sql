FROM raw_etablissements
UNION ALL BY NAME
SELECT * EXCLUDE (erased, removed_at) REPLACE (
    if(erased, '[EFFACE]', code_postal) AS code_postal,
    if(erased, '[EFFACE]', denomination_unite_legale) AS denomination_unite_legale,
    if(erased, 'P', statut_diffusion) AS statut_diffusion
)
FROM (
    SELECT *, statut_diffusion <> 'P'
              AND siren IN (SELECT siren_concerne FROM audit_log WHERE action = 'ANONYMISATION')
                  AS erased
    FROM raw_removed ANTI JOIN raw_etablissements USING (file_id)
    QUALIFY removed_at = max(removed_at) OVER (PARTITION BY file_id)
)
