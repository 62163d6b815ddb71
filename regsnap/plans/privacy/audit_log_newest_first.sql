SELECT row_number() OVER (ORDER BY effectue_le DESC NULLS FIRST, log_id DESC) AS entry_no, *
FROM audit_log
