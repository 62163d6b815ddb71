WITH counted AS (
    SELECT *,
           if(row_number() OVER (PARTITION BY siren ORDER BY requested_at, request_id) = 1,
              (SELECT count(*) FROM raw_etablissements r
               WHERE r.siren = q.siren AND r.statut_diffusion <> 'P'),
              0) AS n
    FROM erasure_requests q
)
SELECT request_id,
       (SELECT coalesce(max(log_id), 0) FROM audit_log)
           + row_number() OVER (ORDER BY requested_at, request_id) AS log_id,
       'ANONYMISATION' AS action, siren AS siren_concerne, n AS nb_lignes_modifiees,
       motif, demandeur,
       if(n > 0, 'SUCCES', 'PARTIEL') AS statut,
       if(n > 0, printf('Anonymisation effectuee : %d etablissement(s)', n),
          'SIREN introuvable ou deja anonymise') AS commentaire,
       if(n > 0, printf('SIREN %s anonymise (%d ligne(s))', siren, n),
          printf('SIREN %s introuvable ou deja anonymise', siren)) AS message
FROM counted
