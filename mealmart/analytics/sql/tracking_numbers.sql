SELECT delivery_id, order_id,
       regexp_extract_all(shipping_label_xml, '<trackingNumber>([^<]+)</trackingNumber>', 1)[1] AS tracking_number
FROM deliveries
