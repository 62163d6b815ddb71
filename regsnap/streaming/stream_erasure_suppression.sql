SELECT siren, siret, annee, mois, file_id,
       if(suppressed, 'P', statut_diffusion) AS statut_diffusion,
       if(suppressed, '[EFFACE]', code_postal) AS code_postal,
       if(suppressed, '[EFFACE]', denomination_unite_legale) AS denomination_unite_legale,
       suppressed
FROM (
    SELECT *, coalesce(statut_diffusion, 'P') <> 'P' AND EXISTS (
        FROM audit_log
        WHERE action = 'ANONYMISATION' AND siren_concerne = r.siren
          AND coalesce(effectue_le <= r.loaded_at, true)
    ) AS suppressed
    FROM raw_etablissements r
)
