SELECT *, false AS inserted FROM customers
UNION ALL
SELECT user_id, 'Bronze', NULL, true
FROM users
ANTI JOIN customers ON customer_id = user_id
WHERE lower(role) = 'customer'
