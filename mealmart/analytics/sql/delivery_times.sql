SELECT delivery_id, minutes AS minutes_to_deliver
FROM {{delivery_outcomes}}
WHERE done AND dropoff_time IS NOT NULL
