SELECT restaurant_id, rating_avg AS stored_rating, stars AS expected_rating, accepted AS review_count
FROM restaurants
JOIN {{accepted_ratings}} USING (restaurant_id)
WHERE rating_avg IS DISTINCT FROM stars
