-- Each payment of a known order once, with the method named in its transaction record.
SELECT customer_id,
       CASE WHEN json_valid(transaction_json) THEN
           if(json_type(transaction_json, '/method') = 'NULL', 'null', transaction_json ->> '/method')
       END AS paid_by
FROM (SELECT DISTINCT * FROM payments)
JOIN food_orders USING (order_id)
