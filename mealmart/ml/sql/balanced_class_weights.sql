SELECT delivery_id,
       failed::INT AS failed_flag,
       count(*) OVER () / (count(DISTINCT failed) OVER () * count(*) OVER (PARTITION BY failed)) AS weight
FROM {{known_deliveries}}
