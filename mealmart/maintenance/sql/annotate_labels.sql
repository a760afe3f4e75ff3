WITH label AS (
    SELECT delivery_id, shipping_label_xml AS text,
           if(order_id IN (SELECT order_id FROM food_orders WHERE special_instructions ILIKE '%door%'),
              string_split(shipping_label_xml, '</carrier>'), NULL) AS pieces
    FROM deliveries
)
SELECT delivery_id,
       if(len(pieces) > 1, array_to_string(pieces, '</carrier><note>Leave at door</note>'), text) AS shipping_label_xml,
       ifnull(len(pieces) - 1, 0)::INT AS notes_added
FROM label
