WITH announced AS (
    SELECT file_id, count(DISTINCT event_id) AS events, min(event_time) AS announced_at
    FROM file_events
    WHERE event_name = 'created' AND file_id IS NOT NULL
    GROUP BY file_id
),
loaded AS (
    SELECT file_id, count(*) AS n, min(loaded_at) AS first_loaded_at
    FROM raw_etablissements
    GROUP BY file_id
)
SELECT file_id, coalesce(events, 0) AS notices, coalesce(n, 0) AS raw_rows,
       announced_at, first_loaded_at,
       CASE WHEN n IS NULL THEN 'not_loaded'
            WHEN events IS NULL THEN 'unannounced'
            ELSE 'loaded' END AS state,
       epoch_us(first_loaded_at) - epoch_us(announced_at) AS delay_micros
FROM announced FULL JOIN loaded USING (file_id)
