SELECT customer_id,
       if(placed BETWEEN 1 AND 4, 'Low', if(placed BETWEEN 5 AND 14, 'Medium', 'High')) || '_Activity' AS retention_category,
       ifnull(placed, 0) AS total_orders,
       ifnull(spent, 0)::DECIMAL(20, 2) AS total_spent
FROM {{customer_history}}
