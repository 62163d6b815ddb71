SELECT siret, annee, mois, coalesce(created_on, epoch_day) AS date_creation,
       CASE WHEN created_on IS NOT NULL THEN 'parsed'
            WHEN epoch_day IS NOT NULL THEN 'epoch'
            ELSE 'none' END AS date_origin,
       coalesce(created_on <> epoch_day, false) AS disagrees
FROM valid_rows
