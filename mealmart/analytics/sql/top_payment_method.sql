SELECT customer_id,
       paid_by AS top_payment_method,
       count(*) AS times_used,
       (sum(count(*)) OVER (PARTITION BY customer_id))::BIGINT AS payments_count
FROM {{customer_payments}}
GROUP BY customer_id, paid_by
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, paid_by NULLS LAST) = 1
