SELECT restaurant_id,
       count(*) AS orders_count,
       sum(total)::DECIMAL(20, 2) AS revenue,
       unique_customers, repeat_customers, reorder_rate,
       CASE
           WHEN min(order_time) >= TIMESTAMP '2025-06-01' THEN 'inserted'
           WHEN max(order_time) >= TIMESTAMP '2025-06-01' THEN 'updated'
           ELSE 'unchanged'
       END AS action
FROM food_orders
JOIN {{reorder_rate}} USING (restaurant_id)
GROUP BY restaurant_id, unique_customers, repeat_customers, reorder_rate
