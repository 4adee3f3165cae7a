-- Required control values that are NULL.
SELECT load_id, 'target_catalog' AS column_name FROM load_control WHERE target_catalog IS NULL
UNION ALL SELECT load_id, 'target_schema' FROM load_control WHERE target_schema IS NULL
UNION ALL SELECT load_id, 'target_table' FROM load_control WHERE target_table IS NULL
UNION ALL SELECT load_id, 'load_type' FROM load_control WHERE load_type IS NULL
UNION ALL SELECT load_id, 'query_key' FROM load_control WHERE query_key IS NULL
UNION ALL SELECT load_id, 'active' FROM load_control WHERE active IS NULL
