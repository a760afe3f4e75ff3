SELECT restaurant_id, avg_rating, revenue FROM {{restaurant_kpi_dataset}}
