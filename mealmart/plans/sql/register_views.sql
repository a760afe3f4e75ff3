SELECT view_name, row_count, column_count, ifnull(summed, 0)::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'customer_order_summary', count(*), 6, sum(total_spent) FROM {{customer_order_summary}}
    UNION ALL SELECT 'restaurant_performance', count(*), 5, sum(revenue) FROM {{restaurant_performance}}
    UNION ALL SELECT 'customer_retention_dataset', count(*), 15, sum(total_spent) FROM {{customer_retention_dataset}}
    UNION ALL SELECT 'delivery_performance_dataset', count(*), 17, sum(minutes_to_deliver)::BIGINT FROM {{delivery_performance_dataset}}
    UNION ALL SELECT 'restaurant_kpi_dataset', count(*), 15, sum(revenue) FROM {{restaurant_kpi_dataset}}
) sizes (view_name, row_count, column_count, summed)
