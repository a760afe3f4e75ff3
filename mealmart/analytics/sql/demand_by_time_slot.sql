WITH demand AS (
    SELECT isodow(order_time) AS weekday, hour(order_time) AS clock, count(*) AS sold, sum(total) AS earned
    FROM food_orders
    GROUP BY ALL
),
service AS (
    SELECT isodow(order_time) AS weekday, hour(order_time) AS clock, count(*) AS trips,
           sum(minutes) * 100000 // nullif(count(minutes), 0) AS took,
           count(*) FILTER (failed) * 100000 // count(*) AS lost
    FROM {{ordered_deliveries}}
    GROUP BY ALL
)
SELECT (weekday % 7 + 1)::INT AS order_dow,
       clock::INT AS order_hour,
       (weekday > 5)::INT AS is_weekend,
       (clock IN (11, 12, 13, 14, 18, 19, 20, 21))::INT AS is_peak,
       sold AS orders_count,
       earned::DECIMAL(20, 2) AS revenue,
       ifnull(trips, 0) AS deliveries,
       round(took::BIGINT * 0.00001, 4)::DECIMAL(14, 4) AS avg_minutes,
       round(lost * 0.00001, 4)::DECIMAL(5, 4) AS fail_rate
FROM demand
LEFT JOIN service USING (weekday, clock)
