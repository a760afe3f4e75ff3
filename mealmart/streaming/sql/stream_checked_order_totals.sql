WITH lines AS (
    SELECT order_id,
           count(*) FILTER (outcome = 'accepted') AS accepted,
           count(*) FILTER (outcome <> 'accepted') AS rejected,
           sum(line_total) FILTER (outcome = 'accepted') AS goods
    FROM {{stream_validated_lines}}
    GROUP BY ALL
)
SELECT order_id,
       ifnull(accepted, 0) AS accepted_lines,
       ifnull(rejected, 0) AS rejected_lines,
       ifnull(goods, subtotal)::DECIMAL(20, 2) AS subtotal,
       ifnull(round(goods * 0.13, 2), tax)::DECIMAL(20, 2) AS tax,
       delivery_fee,
       ifnull(round(goods * 1.13 + delivery_fee, 2), total)::DECIMAL(20, 2) AS total
FROM food_orders FULL JOIN lines USING (order_id)
