WITH lately AS (
    SELECT restaurant_id, count(*) AS sold_lately, sum(total) AS earned_lately
    FROM food_orders
    WHERE order_time >= TIMESTAMP '2025-06-01'
    GROUP BY ALL
)
SELECT restaurant_id,
       restaurant_name,
       ifnull(sold, 0) AS orders_count,
       ifnull(earned, 0)::DECIMAL(20, 2) AS revenue,
       round(((earned * 100)::HUGEINT * 100000 // sold)::BIGINT * 0.0000001, 6)::DECIMAL(14, 6) AS avg_order_value,
       ifnull(COLUMNS('.*_customers$'), 0) AS '\0',
       ifnull(loyalty.reorder_rate, 0)::DECIMAL(5, 4) AS reorder_rate,
       round(ifnull(stars * 100000 // rated, 0)::BIGINT * 0.00001, 4)::DECIMAL(14, 4) AS avg_rating,
       ifnull(rated, 0) AS review_count,
       round(ifnull(minutes * 100000 // nullif(timed, 0), 0)::BIGINT * 0.00001, 4)::DECIMAL(14, 4) AS avg_delivery_minutes,
       round(ifnull(failures * 100000 // trips, 0) * 0.00001, 4)::DECIMAL(5, 4) AS fail_rate,
       (SELECT count(*) FROM menu_items dish WHERE dish.restaurant_id = sums.restaurant_id) AS menu_items_count,
       ifnull(sold_lately, 0) AS orders_30,
       ifnull(earned_lately, 0)::DECIMAL(20, 2) AS revenue_30
FROM {{restaurant_sums}} sums
LEFT JOIN {{reorder_rate}} loyalty USING (restaurant_id)
LEFT JOIN lately USING (restaurant_id)
