SELECT restaurant_id, restaurant_name, orders_count, revenue, avg_rating,
       rated AS review_count,
       round(round((minutes * 100000 // nullif(timed, 0))::BIGINT * 0.00001, 4), 1)::DECIMAL(12, 1) AS avg_delivery_minutes,
       round(failures * 100000 // trips * 0.001, 2)::DECIMAL(5, 2) AS fail_rate_pct,
       revenue_rank, rating_rank
FROM {{restaurant_ranks}}
JOIN {{restaurant_sums}} USING (restaurant_id)
ORDER BY revenue_rank, avg_rating DESC NULLS LAST, restaurant_id
LIMIT 20
