-- Thirty bins for each of two samples. Values are compared with the edges in exact sixtieths.
WITH sample AS (
    SELECT 'completed' AS kind, minutes FROM {{delivery_outcomes}} WHERE done AND minutes IS NOT NULL
    UNION ALL
    SELECT 'target', ifnull(minutes, 0) FROM {{known_deliveries}}
),
bins AS (
    SELECT kind,
           unnest(range(30))::INT AS bin,
           min(minutes) * 60 - if(min(minutes) = max(minutes), 30, 0) AS origin,
           greatest(max(minutes) - min(minutes), 1) * 2 AS step
    FROM sample
    GROUP BY kind
)
SELECT kind,
       bin,
       (origin + bin * step) / 60 AS bin_start,
       (origin + (bin + 1) * step) / 60 AS bin_end,
       count(*) FILTER (
           minutes * 60 >= origin + bin * step AND (bin = 29 OR minutes * 60 < origin + (bin + 1) * step)
       ) AS deliveries
FROM bins
JOIN sample USING (kind)
GROUP BY kind, bin, origin, step
