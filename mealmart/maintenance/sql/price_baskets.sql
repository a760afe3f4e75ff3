SELECT entry.*, price AS unit_price, (price::DECIMAL(20, 2) * qty)::DECIMAL(20, 2) AS line_total
FROM {{explode_baskets}} entry
JOIN menu_items USING (item_id)
