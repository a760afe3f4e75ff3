SELECT column_name, column_value, count(*) AS n
FROM (
    SELECT unnest(['vehicle_type', 'failed_flag']) AS column_name,
           unnest([vehicle_type, failed::INT::VARCHAR]) AS column_value
    FROM {{known_deliveries}}
)
GROUP BY ALL
