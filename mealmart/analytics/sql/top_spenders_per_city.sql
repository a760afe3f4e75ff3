SELECT customer_id, city, loyalty_status, spent AS total_spent,
       dense_rank() OVER (PARTITION BY strip_accents(lower(city)) ORDER BY spent DESC) AS city_spend_rank
FROM {{customer_history}}
JOIN {{primary_address}} USING (customer_id)
WHERE city IS NOT NULL AND placed > 0
QUALIFY city_spend_rank <= 10
