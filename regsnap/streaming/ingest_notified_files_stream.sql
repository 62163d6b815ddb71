WITH announced AS (
    SELECT DISTINCT file_id, file_id IN (SELECT file_id FROM raw_etablissements) AS known
    FROM file_events
    WHERE event_name = 'created' AND file_id IS NOT NULL
),
counted AS (
    SELECT file_id, known,
           count(*) FILTER (NOT known AND len(faults) = 0) AS rows_loaded,
           count(*) FILTER (NOT known AND len(faults) > 0) AS rows_rejected
    FROM announced LEFT JOIN delivered_rows USING (file_id)
    GROUP BY file_id, known
)
SELECT file_id,
       CASE WHEN known THEN 'already_loaded'
            WHEN rows_loaded + rows_rejected = 0 THEN 'missing'
            WHEN rows_rejected = 0 THEN 'loaded'
            WHEN rows_loaded = 0 THEN 'load_failed'
            ELSE 'partially_loaded' END AS outcome,
       rows_loaded, rows_rejected
FROM counted
