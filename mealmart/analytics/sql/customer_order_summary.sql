-- Means are cut to one spare place by integer division and then rounded, which is exact.
SELECT customer_id,
       full_name,
       ifnull(placed, 0) AS total_orders,
       spent AS total_spent,
       round(((spent * 100)::HUGEINT * 100000 // placed)::BIGINT * 0.0000001, 6)::DECIMAL(14, 6) AS avg_order_value,
       ifnull(received, 0) AS delivered_orders
FROM {{customer_history}}
