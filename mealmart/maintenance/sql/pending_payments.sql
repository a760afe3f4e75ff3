SELECT payment_id, new_order_id AS order_id, 'card' AS method, total AS amount, 'pending' AS status,
       '{"created_by":"sp_place_order"}' AS transaction_json
FROM {{place_orders}}
WHERE outcome = 'placed'
