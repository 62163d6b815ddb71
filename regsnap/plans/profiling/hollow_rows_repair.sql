SELECT h.siret, h.annee, h.mois, h.file_id, donor.*
FROM (FROM valid_rows WHERE etat_admin_etab IS NULL) h
LEFT JOIN LATERAL (
    SELECT d.etat_admin_etab, d.activite_principale_etab,
           d.annee AS donor_annee, d.mois AS donor_mois
    FROM valid_rows d
    WHERE d.siret = h.siret AND d.etat_admin_etab IS NOT NULL AND d.month_no <= h.month_no
    ORDER BY d.month_no DESC, d.loaded_at DESC, d.etat_admin_etab DESC,
             d.activite_principale_etab DESC NULLS LAST
    LIMIT 1
) donor ON true
