SELECT ifnull(prep_minutes, 0) AS prep_minutes, ifnull(minutes, 0) AS minutes_to_deliver, count(*) AS deliveries
FROM {{known_deliveries}}
GROUP BY 1, 2
