SELECT output_name, DATE '2025-07-01' AS as_of, row_count, column_count
FROM (
    SELECT 'customer_order_summary', count(*), 6 FROM {{customer_order_summary}}
    UNION ALL SELECT 'restaurant_performance', count(*), 5 FROM {{restaurant_performance}}
    UNION ALL SELECT 'customer_retention_dataset', count(*), 15 FROM {{customer_retention_dataset}}
    UNION ALL SELECT 'delivery_performance_dataset', count(*), 17 FROM {{delivery_performance_dataset}}
    UNION ALL SELECT 'restaurant_kpi_dataset', count(*), 15 FROM {{restaurant_kpi_dataset}}
    UNION ALL SELECT 'customer_spice_ranking', count(*), 5 FROM {{customer_spice_ranking}}
    UNION ALL SELECT 'courier_performance', count(*), 7 FROM {{courier_performance}}
    UNION ALL SELECT 'city_spend_ranking', count(*), 8 FROM {{city_spend_ranking}}
    UNION ALL SELECT 'restaurant_scorecard', count(*), 10 FROM {{restaurant_scorecard}}
) sizes (output_name, row_count, column_count)
