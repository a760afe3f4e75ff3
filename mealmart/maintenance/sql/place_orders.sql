WITH basket AS (
    SELECT request_id,
           count(*) > count(DISTINCT item_id) AS repeats,
           bool_or(qty IS NULL OR qty < 1) AS miscounted,
           sum(line_total) AS goods,
           round(goods * 0.13, 2) AS levy
    FROM {{price_baskets}}
    GROUP BY request_id
),
verdict AS (
    SELECT request_id, goods, levy,
           CASE
               WHEN (customer_id IN (SELECT customer_id FROM customers)
                     AND restaurant_id IN (SELECT restaurant_id FROM restaurants)
                     AND address_id IN (SELECT address_id FROM addresses)) IS NOT TRUE THEN 'unknown_reference'
               WHEN repeats IS NULL THEN 'no_items'
               WHEN miscounted THEN 'bad_quantity'
               WHEN repeats THEN 'repeated_item'
               WHEN goods + levy + 3.99 NOT BETWEEN 0 AND 99999999.99 THEN 'bad_total'
               ELSE 'placed'
           END AS outcome
    FROM (SELECT DISTINCT * FROM order_requests)
    LEFT JOIN basket USING (request_id)
),
placed AS (
    SELECT request_id,
           row_number() OVER arrival + (SELECT ifnull(max(order_id), 6000) FROM food_orders) AS new_order_id,
           row_number() OVER arrival + (SELECT ifnull(max(payment_id), 9000) FROM payments) AS payment_id,
           goods::DECIMAL(10, 2) AS subtotal,
           levy::DECIMAL(10, 2) AS tax,
           3.99::DECIMAL(10, 2) AS delivery_fee,
           (goods + levy + 3.99)::DECIMAL(10, 2) AS total
    FROM verdict
    WHERE outcome = 'placed'
    WINDOW arrival AS (ORDER BY request_id)
)
SELECT request_id, outcome, placed.* EXCLUDE (request_id)
FROM verdict
LEFT JOIN placed USING (request_id)
