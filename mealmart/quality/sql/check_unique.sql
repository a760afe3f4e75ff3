SELECT table_name, column_name, row_key,
       (min(row_key::BIGINT) OVER (PARTITION BY place, strip_accents(lower(cell))))::VARCHAR AS kept_key
FROM {{table_cells}}
WHERE cell IS NOT NULL
  AND place IN ('users.email', 'couriers.license_no', 'payments.order_id', 'deliveries.order_id')
QUALIFY row_key <> kept_key
