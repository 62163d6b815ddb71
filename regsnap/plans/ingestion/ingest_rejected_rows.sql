SELECT delivery, file_id, row_no, siret,
       faults[1].name AS bad_column, faults[1].text AS bad_value, len(faults)::INT AS bad_columns
FROM delivered_rows
WHERE len(faults) > 0
