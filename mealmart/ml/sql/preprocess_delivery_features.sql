-- Deviations are taken of each column's distance from its least value, as ids lose digits otherwise.
WITH filled AS (SELECT delivery_id AS id, is_train, vehicle_type AS vehicle FROM {{impute_delivery_features}}),
seen AS (SELECT ifnull(list(DISTINCT vehicle ORDER BY vehicle), []) AS kinds FROM filled WHERE is_train AND vehicle IS NOT NULL),
numbers AS (
    SELECT filled.*, ifnull(COLUMNS(dataset.* EXCLUDE (minutes_to_deliver, failed_flag, vehicle_type)), 0) AS 'x_\0'
    FROM {{delivery_performance_dataset}} dataset
    JOIN filled ON id = delivery_id
),
paired AS (
    SELECT id, is_train, vehicle, (SELECT kinds FROM seen) AS kinds,
           [COLUMNS('^x_.*'), COLUMNS('^x_.*') - min(COLUMNS('^x_.*')) OVER ()] AS '\0'
    FROM numbers
)
SELECT id AS delivery_id,
       is_train,
       (COLUMNS('^x_.*'))[1] / ifnull(nullif(stddev_pop((COLUMNS('^x_.*'))[2]) FILTER (is_train) OVER (), 0), 1) AS '\0',
       [(kind IS NOT DISTINCT FROM vehicle)::INT FOR kind IN kinds] AS vehicle_onehot
FROM paired
