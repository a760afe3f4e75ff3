WITH limits (place, characters) AS (VALUES
    ('users.full_name', 100), ('users.email', 120), ('users.phone', 20),
    ('addresses.address_line', 120), ('addresses.city', 60), ('addresses.province', 10),
    ('addresses.postal_code', 10), ('addresses.country', 60),
    ('restaurants.name', 120), ('restaurants.cuisine_type', 40), ('restaurants.phone', 20), ('restaurants.city', 60),
    ('menu_items.name', 120), ('menu_items.description', 255), ('menu_items.menu_title', 80),
    ('couriers.license_no', 40), ('reviews.comments', 255)
)
SELECT table_name, column_name, row_key, if(ends_with(column_name, '_json'), 'bad_json', 'too_long') AS rule
FROM {{table_cells}}
LEFT JOIN limits USING (place)
WHERE length(cell) > characters
   OR (column_name IN ('special_instructions', 'shipping_label_xml') AND strlen(cell) > 65535)
   OR (ends_with(column_name, '_json') AND NOT json_valid(cell))
