SELECT siren, siret, statut_diffusion, denomination_unite_legale, code_postal
FROM raw_etablissements
WHERE siren IN (SELECT siren FROM privacy_requests WHERE kind = 'ACCES')
