WITH resident AS (
    SELECT customer_id, full_name, city, strip_accents(lower(city)) AS town,
           ifnull(spent, 0)::DECIMAL(20, 2) AS total_spent, ifnull(placed, 0) AS orders_count
    FROM {{customer_history}}
    JOIN {{primary_address}} USING (customer_id)
    WHERE city IS NOT NULL
)
SELECT resident.* EXCLUDE (town),
       top_payment_method,
       tracking_share_pct,
       dense_rank() OVER (PARTITION BY town ORDER BY total_spent DESC) AS city_spend_rank
FROM resident
LEFT JOIN {{top_payment_method}} USING (customer_id)
LEFT JOIN {{customer_tracking_share}} USING (customer_id)
ORDER BY town, city_spend_rank, customer_id
LIMIT 100
