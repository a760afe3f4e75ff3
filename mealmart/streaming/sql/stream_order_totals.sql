SELECT * FROM {{order_totals_after_insert}}
