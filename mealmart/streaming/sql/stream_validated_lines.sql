SELECT DISTINCT order_id, item_id, quantity, line_total,
       CASE
           WHEN order_id NOT IN (SELECT order_id FROM food_orders) THEN 'unknown_order'
           WHEN item_id NOT IN (SELECT item_id FROM menu_items) THEN 'unknown_item'
           WHEN quantity < 1 THEN 'bad_quantity'
           ELSE 'accepted'
       END AS outcome
FROM order_items
