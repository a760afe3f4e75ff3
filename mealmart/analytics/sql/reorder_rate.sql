SELECT restaurant_id,
       count(*) FILTER (visit = 1) AS unique_customers,
       count(*) FILTER (visit = 2) AS repeat_customers,
       round(repeat_customers * 100000 // unique_customers * 0.00001, 4)::DECIMAL(5, 4) AS reorder_rate
FROM (SELECT restaurant_id, row_number() OVER (PARTITION BY restaurant_id, customer_id) AS visit FROM food_orders)
GROUP BY restaurant_id
