SELECT restaurant_id, ifnull(stars, rating_avg) AS rating_avg, ifnull(accepted, 0) AS review_count
FROM restaurants
LEFT JOIN {{accepted_ratings}} USING (restaurant_id)
