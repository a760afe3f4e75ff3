SELECT customer_id,
       ifnull(COLUMNS(* EXCLUDE (customer_id, retention_category, is_active_recent_60d)), 0) AS '\0',
       retention_category,
       is_active_recent_60d
FROM {{customer_retention_dataset}}
