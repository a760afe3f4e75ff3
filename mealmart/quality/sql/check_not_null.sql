SELECT table_name, column_name, row_key
FROM {{table_cells}}
WHERE cell IS NULL
  AND NOT ends_with(column_name, '_json')
  AND place NOT IN (
      'users.phone', 'addresses.latitude', 'addresses.longitude',
      'restaurants.phone', 'restaurants.city', 'restaurants.rating_avg',
      'menu_items.description', 'menu_items.calories', 'couriers.hired_at',
      'food_orders.special_instructions', 'deliveries.pickup_time', 'deliveries.dropoff_time',
      'deliveries.distance_km', 'deliveries.shipping_label_xml', 'reviews.comments'
  )
