WITH trip AS (SELECT courier_id, failed, tracked AS has_number FROM {{delivery_outcomes}})
SELECT courier_id,
       count(*) FILTER (has_number) AS tracked,
       count(*) - tracked AS untracked,
       round(count(*) FILTER (failed AND has_number) * 100000 // nullif(tracked, 0) * 0.001, 2)::DECIMAL(5, 2) AS tracked_fail_pct,
       round(count(*) FILTER (failed AND NOT has_number) * 100000 // nullif(untracked, 0) * 0.001, 2)::DECIMAL(5, 2) AS untracked_fail_pct
FROM trip
GROUP BY courier_id
