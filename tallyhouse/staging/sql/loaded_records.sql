-- uses: judged_records
SELECT entity, record_key, [nullif(f, '') FOR f IN fields] AS f FROM judged_records WHERE status = 'loaded'
