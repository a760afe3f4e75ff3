WITH dish AS (
    SELECT item_id,
           CASE WHEN json_valid(allergens_json) THEN
               if(json_type(allergens_json, '/spice_level') = 'NULL', 'null', allergens_json ->> '/spice_level')
           END AS heat
    FROM menu_items
),
habit AS (
    SELECT customer_id, heat, count(*) AS lines
    FROM (SELECT DISTINCT order_id, item_id FROM order_items)
    JOIN dish USING (item_id)
    JOIN food_orders USING (order_id)
    GROUP BY customer_id, heat
    QUALIFY count(*) = max(count(*)) OVER (PARTITION BY customer_id)
)
SELECT customer_id,
       full_name,
       CASE WHEN json_valid(preferences_json) THEN
           if(json_type(preferences_json, '/spicy') = 'NULL', 'null', preferences_json ->> '/spicy')
       END AS likes_spicy,
       heat AS top_spice_level,
       lines AS times_ordered
FROM habit
JOIN {{customer_history}} USING (customer_id)
ORDER BY lines DESC, customer_id, heat NULLS LAST
LIMIT 20
