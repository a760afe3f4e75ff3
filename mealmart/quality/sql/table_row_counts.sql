SELECT table_name, count(row_key) AS row_count
FROM {{table_names}}
LEFT JOIN {{table_keys}} USING (table_name)
GROUP BY ALL
UNION ALL
SELECT 'menus', count(DISTINCT menu_id) FROM menu_items
