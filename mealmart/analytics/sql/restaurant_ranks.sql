SELECT restaurant_id,
       sold AS orders_count,
       earned AS revenue,
       round((stars * 1000 // rated)::BIGINT * 0.001, 2)::DECIMAL(12, 2) AS avg_rating,
       rank() OVER (ORDER BY earned DESC) AS revenue_rank,
       rank() OVER (ORDER BY ifnull(avg_rating, 0) DESC) AS rating_rank
FROM {{restaurant_sums}}
WHERE sold IS NOT NULL
