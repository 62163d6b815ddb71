SELECT * EXCLUDE (erased) REPLACE (
    if(erased, '[EFFACE]', code_postal) AS code_postal,
    if(erased, '[EFFACE]', denomination_unite_legale) AS denomination_unite_legale,
    if(erased, 'P', statut_diffusion) AS statut_diffusion
)
FROM (
    SELECT *, statut_diffusion <> 'P' AND siren IN (SELECT siren FROM erasure_requests) AS erased
    FROM raw_etablissements
)
