WITH cancelled AS (
    SELECT order_id,
           order_id IN (SELECT order_id FROM payments UNION SELECT order_id FROM deliveries) AS held
    FROM food_orders
    WHERE lower(status) = 'cancelled'
)
SELECT order_id,
       if(held, 'blocked', 'deleted') AS outcome,
       (SELECT count(DISTINCT item_id) FROM order_items line WHERE line.order_id = cancelled.order_id AND NOT held) AS lines_deleted,
       (SELECT count(DISTINCT review_id) FROM reviews review WHERE review.order_id = cancelled.order_id AND NOT held) AS reviews_deleted
FROM cancelled
