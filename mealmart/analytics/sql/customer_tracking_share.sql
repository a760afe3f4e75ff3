SELECT customer_id,
       count(*) AS deliveries,
       count(*) FILTER (tracked) AS with_tracking,
       round(count(*) FILTER (tracked) * 100000 // count(*) * 0.001, 2)::DECIMAL(5, 2) AS tracking_share_pct
FROM {{ordered_deliveries}}
GROUP BY ALL
