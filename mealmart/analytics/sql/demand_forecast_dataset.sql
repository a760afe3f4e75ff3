WITH sales AS (
    SELECT restaurant_id, order_time::DATE AS order_date, count(*) AS n, sum(total) AS amount
    FROM food_orders JOIN restaurants USING (restaurant_id)
    WHERE order_time < '2025-07-01'
    GROUP BY ALL
),
calendar AS (
    SELECT restaurant_id,
           unnest(range(opened, DATE '2025-07-01', INTERVAL 1 DAY))::DATE AS order_date
    FROM (SELECT restaurant_id, min(order_date) AS opened FROM sales GROUP BY ALL)
),
days AS (
    SELECT restaurant_id, order_date, ifnull(n, 0) AS orders_count, ifnull(amount, 0) AS revenue
    FROM calendar LEFT JOIN sales USING (restaurant_id, order_date)
)
SELECT restaurant_id, order_date, orders_count, revenue::DECIMAL(20, 2) AS revenue,
       (dayofweek(order_date) + 1)::INT AS order_dow,
       (dayofweek(order_date) IN (0, 6))::INT AS is_weekend,
       lag(orders_count, 1) OVER by_day AS orders_lag_1,
       lag(orders_count, 7) OVER by_day AS orders_lag_7,
       ifnull(sum(orders_count) OVER lately, 0)::BIGINT AS orders_30,
       ifnull(sum(days.revenue) OVER lately, 0)::DECIMAL(20, 2) AS revenue_30
FROM days
WINDOW by_day AS (PARTITION BY restaurant_id ORDER BY order_date),
       lately AS (PARTITION BY restaurant_id ORDER BY order_date
                  RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
