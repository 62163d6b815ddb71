WITH due AS (
    SELECT table_name,
           unnest(generate_series(min(check_date), DATE '2026-08-05', INTERVAL 1 DAY))::DATE
               AS check_date
    FROM monitoring_volume
    GROUP BY table_name
),
missed AS (
    SELECT *, check_date - row_number() OVER (PARTITION BY table_name ORDER BY check_date)::INT
                  AS stretch
    FROM due ANTI JOIN monitoring_volume USING (table_name, check_date)
)
SELECT table_name, min(check_date) AS first_missed, max(check_date) AS last_missed,
       count(*)::INT AS missed_days, last_missed = DATE '2026-08-05' AS still_open
FROM missed
GROUP BY table_name, stretch
