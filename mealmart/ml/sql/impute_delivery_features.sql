WITH trip AS (SELECT *, order_time < TIMESTAMP '2025-04-01' AS is_train FROM {{known_deliveries}})
SELECT delivery_id,
       is_train,
       coalesce(prep_minutes, (SELECT median(prep_minutes) FROM trip WHERE is_train), 0)::DOUBLE AS prep_minutes,
       coalesce(vehicle_type, (
           SELECT vehicle_type FROM trip WHERE is_train AND vehicle_type IS NOT NULL
           GROUP BY vehicle_type ORDER BY count(*) DESC, vehicle_type LIMIT 1
       )) AS vehicle_type
FROM trip
