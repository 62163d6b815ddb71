SELECT siren, count(*) AS restricted_rows,
       count(*) FILTER (clean.name <> '[EFFACE]') AS name_leaks,
       count(*) FILTER (clean.postcode <> '[EFFACE]') AS postcode_leaks,
       max(loaded_at) FILTER (clean.name <> '[EFFACE]' OR clean.postcode <> '[EFFACE]')
           AS last_leak_at
FROM raw_rows
WHERE clean.diffusion = 'P'
GROUP BY siren
HAVING name_leaks > 0 OR postcode_leaks > 0
