WITH files AS (
    SELECT file_id, count(*) AS row_count, min(loaded_at) AS first_loaded_at,
           list_sort(list(content)) AS contents
    FROM (
        SELECT file_id, loaded_at, struct_pack(*COLUMNS(* EXCLUDE (file_id, loaded_at))) AS content
        FROM raw_etablissements
    )
    GROUP BY file_id
)
SELECT file_id, row_count, first_loaded_at,
       first_value(file_id) OVER (PARTITION BY contents ORDER BY first_loaded_at, file_id)
           AS original_file_id,
       original_file_id <> file_id AS resent
FROM files
