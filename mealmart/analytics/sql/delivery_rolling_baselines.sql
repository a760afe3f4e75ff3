WITH baseline AS (
    SELECT delivery_id,
           order_time::DATE AS order_date,
           sum(minutes) OVER kitchen * 100000 // nullif(count(minutes) OVER kitchen, 0) AS rest_avg_minutes_30d,
           sum(failed::INT) OVER kitchen * 100000 // nullif(count(*) OVER kitchen, 0) AS rest_fail_rate_30d,
           sum(minutes) OVER rider * 100000 // nullif(count(minutes) OVER rider, 0) AS courier_avg_minutes_30d,
           sum(failed::INT) OVER rider * 100000 // nullif(count(*) OVER rider, 0) AS courier_fail_rate_30d
    FROM {{ordered_deliveries}}
    WINDOW kitchen AS (PARTITION BY restaurant_id ORDER BY order_time::DATE
                       RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING),
           rider AS (PARTITION BY courier_id ORDER BY order_time::DATE
                     RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT delivery_id, order_date, round(ifnull(COLUMNS('.*_30d$'), 0)::BIGINT * 0.00001, 4) AS '\0'
FROM baseline
