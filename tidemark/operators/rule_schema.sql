-- The envelope check of each feed row.
SELECT pipeline_name, page_no, pos, 'schema' AS rule, schema_msg IS NULL AS passed,
       coalesce(schema_msg, 'record schema is valid') AS message
FROM ({record_checks})
