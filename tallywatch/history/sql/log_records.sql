-- The last intact record of each application, kind and ids. Resubmissions are discarded first.
SELECT app_id, kind, ids, at_ms, body
FROM log_lines
WHERE intact AND (kind <> 'TaskEnd' OR (body ->> '/Task End Reason/Reason') <> 'Resubmitted')
QUALIFY row_number() OVER (PARTITION BY app_id, kind, ids ORDER BY file_no DESC, line_no DESC) = 1
