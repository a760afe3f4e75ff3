SELECT customer_id, address_id, city
FROM addresses
WHERE address_id IN (
    SELECT first(address_id ORDER BY is_default DESC NULLS LAST, address_id DESC)
    FROM addresses
    GROUP BY customer_id
)
