SELECT siren, requests, least(count(*) FILTER (statut_diffusion <> 'P'), 1) AS successes,
       count(*) FILTER (statut_diffusion <> 'P') AS rows_changed,
       count(file_id) - count(statut_diffusion) AS rows_skipped
FROM (SELECT siren, count(*) AS requests FROM erasure_requests GROUP BY siren)
LEFT JOIN raw_etablissements USING (siren)
GROUP BY siren, requests
