SELECT customer_id, total_orders, ifnull(avg_order_value, 0)::DECIMAL(14, 6) AS avg_order_value,
       (total_orders < 2)::INT AS inactive
FROM {{customer_order_summary}}
