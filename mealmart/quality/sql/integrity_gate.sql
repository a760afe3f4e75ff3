WITH found AS (
    SELECT 'check_not_null' AS check_name, table_name, row_key FROM {{check_not_null}}
    UNION ALL SELECT 'check_primary_keys', table_name, row_key FROM {{check_primary_keys}}
    UNION ALL SELECT 'check_unique', table_name, row_key FROM {{check_unique}}
    UNION ALL SELECT 'check_foreign_keys', table_name, row_key FROM {{check_foreign_keys}}
    UNION ALL SELECT 'check_ranges', table_name, row_key FROM {{check_ranges}}
    UNION ALL SELECT 'check_enums', table_name, row_key FROM {{check_enums}}
    UNION ALL SELECT 'check_types', table_name, row_key FROM {{check_types}}
),
checklist AS (
    SELECT table_name,
           'check_' || unnest(['not_null', 'primary_keys', 'unique', 'foreign_keys', 'ranges', 'enums', 'types']) AS check_name
    FROM {{table_names}}
)
SELECT table_name, check_name, count(row_key) AS violations, count(DISTINCT row_key) AS rows_affected,
       violations = 0 AS passed
FROM checklist
LEFT JOIN found USING (table_name, check_name)
GROUP BY table_name, check_name
