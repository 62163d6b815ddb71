SELECT column_name, value AS bad_value, count(*) AS row_count,
       count(DISTINCT origin.file_id) AS file_count,
       min(origin.loaded_at) AS first_loaded_at, max(origin.loaded_at) AS last_loaded_at
FROM offending_cells
WHERE kind = 'accepted_values'
GROUP BY column_name, value
