SELECT * FROM monitoring_volume WHERE check_date >= DATE '2026-07-29'
