SELECT order_id, status AS old_status, if(changed, 'delivered', status) AS status, changed
FROM (
    SELECT order_id, status,
           lower(status) IN ('placed', 'preparing', 'out_for_delivery')
               AND order_id IN (SELECT order_id FROM {{delivery_outcomes}} WHERE done) AS changed
    FROM food_orders
)
