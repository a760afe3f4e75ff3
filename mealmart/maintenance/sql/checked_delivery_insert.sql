WITH trip AS (SELECT *, (pickup_time >= TIMESTAMP '2025-06-01') IS TRUE AS fresh FROM deliveries)
SELECT delivery_id,
       order_id,
       nullif(concat_ws(' ',
           if(lower(status) IN ('assigned', 'picked_up', 'delivered', 'failed'), NULL, 'check_enums:status'),
           if(strlen(shipping_label_xml) > 65535, 'check_types:shipping_label_xml', NULL),
           if(courier_id IN (SELECT courier_id FROM couriers), NULL, 'check_foreign_keys:courier_id'),
           if(order_id IN (SELECT order_id FROM food_orders), NULL, 'check_foreign_keys:order_id'),
           if(row_number() OVER (PARTITION BY order_id ORDER BY fresh, delivery_id) > 1, 'check_unique:order_id', NULL)
       ), '') AS reason
FROM trip
QUALIFY fresh
