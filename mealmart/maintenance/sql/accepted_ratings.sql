-- Per restaurant with reviews on the scale: their mean, their number, and how many are new.
SELECT restaurant_id,
       round((sum(rating) * 1000 // count(*))::BIGINT * 0.001, 2)::DECIMAL(3, 2) AS stars,
       count(*) AS accepted,
       count(*) FILTER (created_at >= TIMESTAMP '2025-06-01') AS fresh
FROM (SELECT DISTINCT * FROM reviews)
WHERE rating IN (1, 2, 3, 4, 5)
GROUP BY ALL
