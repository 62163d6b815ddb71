SELECT * EXCLUDE (
    siren, siret, denomination, code_postal, commune, code_commune,
    date_creation_etab, date_creation_ul
)
FROM fact
WHERE statut_diffusion = 'O'
