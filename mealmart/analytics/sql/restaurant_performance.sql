-- Each order counts once per review of its restaurant.
SELECT restaurant_id,
       restaurant_name,
       ifnull(sold, 0) * ifnull(rated, 1) AS orders_count,
       (earned * ifnull(rated, 1))::DECIMAL(32, 2) AS revenue,
       round((stars * 100000 // rated)::BIGINT * 0.00001, 4)::DECIMAL(14, 4) AS avg_rating
FROM {{restaurant_sums}}
