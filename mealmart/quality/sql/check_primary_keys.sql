SELECT table_name, row_key, count(*) AS occurrences
FROM {{table_keys}}
GROUP BY ALL
HAVING count(*) > 1
