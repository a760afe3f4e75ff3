-- Customers with an account; the order figures are null for those who never ordered.
SELECT *
FROM customers
JOIN (SELECT user_id AS customer_id, full_name, created_at FROM users) USING (customer_id)
LEFT JOIN (
    SELECT customer_id,
           count(*) AS placed,
           sum(total)::DECIMAL(20, 2) AS spent,
           count(*) FILTER (lower(status) = 'delivered') AS received,
           count(*) FILTER (lower(status) = 'cancelled') AS called_off,
           bool_or(order_time >= TIMESTAMP '2025-05-02') AS ordered_lately
    FROM food_orders
    GROUP BY ALL
) USING (customer_id)
