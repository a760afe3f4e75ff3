-- Baselines are taken over all deliveries with an order, before unknown entities are dropped.
WITH lately AS (
    SELECT *,
           if(order_time >= TIMESTAMP '2025-06-01', minutes, NULL) AS took,
           if(order_time >= TIMESTAMP '2025-06-01', failed::INT, NULL) AS lost
    FROM {{ordered_deliveries}}
),
baseline AS (
    SELECT delivery_id,
           sum(took) OVER kitchen * 100000 // nullif(count(took) OVER kitchen, 0) AS rest_avg_minutes_30d,
           sum(lost) OVER kitchen * 100000 // nullif(count(lost) OVER kitchen, 0) AS rest_fail_rate_30d,
           sum(took) OVER rider * 100000 // nullif(count(took) OVER rider, 0) AS courier_avg_minutes_30d,
           sum(lost) OVER rider * 100000 // nullif(count(lost) OVER rider, 0) AS courier_fail_rate_30d
    FROM lately
    WINDOW kitchen AS (PARTITION BY restaurant_id), rider AS (PARTITION BY courier_id)
)
SELECT delivery_id, order_id, restaurant_id, courier_id,
       minutes AS minutes_to_deliver,
       failed::INT AS failed_flag,
       hour(order_time)::INT AS order_hour,
       (isodow(order_time) % 7 + 1)::INT AS order_dow,
       (isodow(order_time) > 5)::INT AS is_weekend,
       (order_hour IN (11, 12, 13, 14, 18, 19, 20, 21))::INT AS is_peak,
       prep_minutes,
       vehicle_type,
       tracked::INT AS has_tracking,
       round(ifnull(COLUMNS('.*_30d$'), 0)::BIGINT * 0.00001, 4) AS '\0'
FROM {{known_deliveries}}
JOIN baseline USING (delivery_id)
