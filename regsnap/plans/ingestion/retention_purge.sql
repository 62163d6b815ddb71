SELECT file_id, count(*) FILTER (NOT stays) AS rows_purged, count(*) FILTER (stays) AS rows_kept,
       min(removed_at) FILTER (stays) + INTERVAL 7 DAYS AS next_expiry,
       CASE WHEN file_id IN (SELECT file_id FROM raw_etablissements) THEN 'in_raw'
            WHEN bool_or(stays) THEN 'recoverable'
            ELSE 'gone' END AS state
FROM (SELECT *, removed_at >= TIMESTAMP '2026-07-29' AS stays FROM raw_removed)
GROUP BY file_id
