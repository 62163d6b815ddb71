SELECT side_table, file_id, siren, siret, if(erased, 'P', statut_diffusion) AS statut_diffusion,
       if(erased, '[EFFACE]', code_postal) AS code_postal, commune,
       if(erased, '[EFFACE]', denomination_unite_legale) AS denomination_unite_legale
FROM (
    SELECT *, statut_diffusion <> 'P' AND siren IN (
        SELECT siren FROM erasure_requests
        UNION SELECT siren_concerne FROM audit_log WHERE action = 'ANONYMISATION'
    ) AS erased
    FROM (
        SELECT 'rejected' AS side_table, * FROM delivered_rows WHERE len(faults) > 0
        UNION ALL BY NAME SELECT 'dropped' AS side_table, * FROM raw_rows WHERE NOT is_valid
        UNION ALL BY NAME SELECT 'removed' AS side_table, * FROM raw_removed
    )
)
