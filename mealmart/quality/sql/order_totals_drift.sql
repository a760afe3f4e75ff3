SELECT order_id,
       due.subtotal AS expected_subtotal,
       due.tax AS expected_tax,
       due.total AS expected_total,
       stored.total AS stored_total,
       (stored.total - due.total)::DECIMAL(20, 2) AS difference
FROM food_orders stored
JOIN {{order_totals_after_insert}} due USING (order_id)
WHERE stored.subtotal <> due.subtotal OR stored.tax <> due.tax OR stored.total <> due.total
