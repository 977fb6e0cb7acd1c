-- uses: judged_records
SELECT record_id, entity, status, record_key FROM judged_records
