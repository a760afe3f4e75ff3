WITH spaced AS (
    SELECT trim(regexp_replace(ifnull(vehicle_type, 'Unknown'), '[\s\v\p{Z}]+', ' ', 'g')) AS label, failed
    FROM {{known_deliveries}}
),
counted AS (
    SELECT ifnull(array_to_string(
               [upper(part[1]) || lower(part[2:]) FOR part IN regexp_extract_all(label, '\pL+|\PL+')], ''
           ), '') AS vehicle_type,
           count(*) AS n,
           count(*) FILTER (failed) AS failures
    FROM spaced
    GROUP BY 1
),
divided AS (
    SELECT *, failures * 10000 // n AS hundredths, failures * 10000 % n AS remainder FROM counted
)
SELECT vehicle_type, n, failures, failures / n AS rate,
       ((hundredths + (2 * remainder + hundredths % 2 > n)::INT) * 0.01)::DECIMAL(5, 2) AS rate_pct
FROM divided
ORDER BY rate DESC, vehicle_type
