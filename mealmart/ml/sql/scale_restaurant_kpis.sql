SELECT restaurant_id,
       COLUMNS(* EXCLUDE (restaurant_id))
           / ifnull(nullif(stddev_pop(COLUMNS(* EXCLUDE (restaurant_id))) OVER (), 0), 1) AS 'x_\0'
FROM (
    SELECT restaurant_id, revenue, orders_count, avg_rating, avg_delivery_minutes, fail_rate, reorder_rate, menu_items_count
    FROM {{restaurant_kpi_dataset}}
)
