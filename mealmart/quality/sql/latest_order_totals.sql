SELECT order_id, subtotal, tax, delivery_fee, total
FROM food_orders
QUALIFY row_number() OVER (ORDER BY order_id DESC) <= 5
ORDER BY order_id DESC
