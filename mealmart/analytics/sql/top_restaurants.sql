SELECT * FROM {{restaurant_performance}}
ORDER BY revenue DESC NULLS LAST, restaurant_id
LIMIT 20
