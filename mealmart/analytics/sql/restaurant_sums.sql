-- Every restaurant's raw sums and counts; null where it has no orders, reviews or deliveries.
SELECT *
FROM (SELECT restaurant_id, name AS restaurant_name FROM restaurants)
LEFT JOIN (
    SELECT restaurant_id, count(*) AS sold, sum(total)::DECIMAL(20, 2) AS earned
    FROM food_orders GROUP BY ALL
) USING (restaurant_id)
LEFT JOIN (
    SELECT restaurant_id, count(*) AS rated, sum(rating) AS stars
    FROM (SELECT DISTINCT * FROM reviews) GROUP BY ALL
) USING (restaurant_id)
LEFT JOIN (
    SELECT restaurant_id, count(*) AS trips, count(*) FILTER (failed) AS failures,
           count(minutes) AS timed, sum(minutes) AS minutes
    FROM {{ordered_deliveries}} GROUP BY ALL
) USING (restaurant_id)
