SELECT customer_id, full_name, total_spent
FROM {{top_customers}}
WHERE total_spent IS NOT NULL
ORDER BY total_spent, customer_id
