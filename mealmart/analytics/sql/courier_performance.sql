SELECT courier_id,
       full_name AS courier_name,
       count(*) FILTER (done) AS deliveries,
       round(round(
           (sum(minutes) FILTER (done) * 100000 // nullif(count(minutes) FILTER (done), 0))::BIGINT * 0.00001, 4
       ), 1)::DECIMAL(12, 1) AS avg_minutes,
       count(*) FILTER (done AND tracked) AS with_tracking,
       round(count(*) FILTER (failed) * 100000 // count(*) * 0.001, 2)::DECIMAL(5, 2) AS fail_rate_pct,
       round(count(*) FILTER (failed AND NOT tracked) * 100000 // count(*) * 0.001, 2)::DECIMAL(5, 2) AS fail_rate_no_tracking_pct
FROM {{delivery_outcomes}}
JOIN couriers USING (courier_id)
JOIN users USING (user_id)
GROUP BY courier_id, full_name
HAVING count(*) FILTER (done) >= 5
ORDER BY avg_minutes NULLS FIRST, fail_rate_no_tracking_pct, courier_id
