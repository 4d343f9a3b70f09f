SELECT kind, field_name,
       CASE WHEN found = 'VARCHAR' THEN 'string'
            WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(found) END AS json_type,
       count(*) AS records, count(DISTINCT file_id) AS files,
       min(delivered_at) AS first_seen, max(delivered_at) AS last_seen
FROM (SELECT file_id, unnest(json_keys(record)) AS field_name, unnest(json_type(record, '$.*')) AS found
      FROM json_elements)
JOIN array_files USING (file_id)
GROUP BY ALL
