SELECT DISTINCT * EXCLUDE (file_id, loaded_at) FROM raw_etablissements
