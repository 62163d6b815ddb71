SELECT etablissement_sk, partition_annee_mois, siren, siret,
       if(erased, 'P', statut_diffusion) AS statut_diffusion,
       if(erased, '[EFFACE]', code_postal) AS code_postal,
       if(erased, '[EFFACE]', denomination) AS denomination
FROM (SELECT *, siren IN (SELECT siren FROM erasure_requests) AS erased FROM fact)
