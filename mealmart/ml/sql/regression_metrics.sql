WITH guess AS (
    SELECT unnest(['rest_avg_minutes_30d', 'courier_avg_minutes_30d']) AS predictor,
           minutes_to_deliver AS actual,
           minutes_to_deliver - unnest([rest_avg_minutes_30d, courier_avg_minutes_30d])::DOUBLE AS miss
    FROM {{delivery_performance_dataset}}
)
SELECT predictor,
       count(actual) AS n,
       avg(abs(miss)) AS mae,
       if(var_pop(actual) > 0, 1 - sum(miss * miss) / (n * var_pop(actual)), (mae = 0)::DOUBLE) AS r2
FROM (VALUES ('rest_avg_minutes_30d'), ('courier_avg_minutes_30d')) wanted (predictor)
LEFT JOIN guess USING (predictor)
GROUP BY predictor
