SELECT table_name, count(*)::INT AS days_used,
       regr_slope(total_rows, check_date - DATE '2026-09-04') AS rows_per_day,
       regr_intercept(total_rows, check_date - DATE '2026-09-04') AS forecast_rows,
       forecast_rows > 1000000 AS over_ceiling
FROM daily_totals
WHERE total_rows > 0
GROUP BY table_name
HAVING count(*) >= 2
