SELECT restaurant_id, if(fresh > 0, stars, rating_avg) AS rating_avg, ifnull(fresh, 0) AS new_reviews
FROM restaurants
LEFT JOIN {{accepted_ratings}} USING (restaurant_id)
