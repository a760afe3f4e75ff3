SELECT order_id,
       CASE
           WHEN total IS NULL THEN 'no_order'
           WHEN count(amount) = 0 THEN 'no_payment'
           WHEN count(amount) > 1 THEN 'several_payments'
           WHEN sum(amount) <> total THEN 'amount_differs'
       END AS finding,
       total AS order_total,
       count(amount) AS payments_count,
       sum(amount)::DECIMAL(20, 2) AS paid_amount
FROM food_orders
FULL JOIN (SELECT DISTINCT * FROM payments) USING (order_id)
GROUP BY order_id, total
HAVING finding IS NOT NULL
