WITH line AS (
    SELECT DISTINCT *, item_id IN (SELECT item_id FROM menu_items WHERE menu_is_active = 0) AS withdrawn
    FROM order_items
),
charged AS (
    SELECT order_id, sum(if(withdrawn, 0, line_total)) AS goods
    FROM line
    GROUP BY ALL
    HAVING bool_or(withdrawn)
)
SELECT order_id,
       ifnull(goods, subtotal)::DECIMAL(20, 2) AS subtotal,
       ifnull(round(goods * 0.13, 2), tax)::DECIMAL(20, 2) AS tax,
       delivery_fee,
       ifnull(round(goods * 1.13 + delivery_fee, 2), total)::DECIMAL(20, 2) AS total,
       goods IS NOT NULL AS touched
FROM food_orders
LEFT JOIN charged USING (order_id)
