WITH charged AS (
    SELECT order_id, sum(line_total) AS goods FROM (SELECT DISTINCT * FROM order_items) GROUP BY ALL
)
SELECT order_id,
       ifnull(goods, subtotal)::DECIMAL(20, 2) AS subtotal,
       ifnull(round(goods * 0.13, 2), tax)::DECIMAL(20, 2) AS tax,
       delivery_fee,
       ifnull(round(goods * 1.13 + delivery_fee, 2), total)::DECIMAL(20, 2) AS total,
       goods IS NOT NULL AS touched
FROM food_orders
LEFT JOIN charged USING (order_id)
