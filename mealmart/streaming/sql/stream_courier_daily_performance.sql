SELECT courier_id,
       pickup_time::DATE AS pickup_date,
       count(*) AS deliveries,
       count(*) FILTER (failed) AS failures,
       count(*) FILTER (tracked) AS with_tracking,
       round((sum(minutes) * 100000 // nullif(count(minutes), 0))::BIGINT * 0.00001, 4)::DECIMAL(14, 4) AS avg_minutes
FROM {{delivery_outcomes}}
WHERE pickup_time IS NOT NULL
GROUP BY ALL
