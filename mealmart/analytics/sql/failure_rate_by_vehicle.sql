SELECT vehicle_type, count(*) AS n, count(*) FILTER (failed) AS failures, failures / n AS rate
FROM {{known_deliveries}}
WHERE vehicle_type IS NOT NULL
GROUP BY vehicle_type
ORDER BY rate, vehicle_type
