SELECT * FROM {{customer_order_summary}}
ORDER BY total_spent DESC NULLS LAST, customer_id
LIMIT 10
