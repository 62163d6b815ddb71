SELECT t.table_name, t.check_date, t.total_rows, count(b.total_rows)::INT AS baseline_days,
       if(baseline_days >= 7, avg(b.total_rows), NULL) AS baseline_mean,
       if(baseline_days >= 7, stddev_samp(b.total_rows), NULL) AS baseline_stddev,
       CASE WHEN baseline_days < 7 THEN 'unknown'
            WHEN t.total_rows < baseline_mean - 3 * baseline_stddev THEN 'drop'
            WHEN t.total_rows > baseline_mean + 3 * baseline_stddev THEN 'spike'
            ELSE 'normal' END AS verdict
FROM daily_totals t
LEFT JOIN daily_totals b
    ON b.table_name = t.table_name AND b.check_date BETWEEN t.check_date - 14 AND t.check_date - 1
GROUP BY t.table_name, t.check_date, t.total_rows
