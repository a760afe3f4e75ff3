-- Every delivery with its duration and its flags.
SELECT *,
       date_sub('minute', pickup_time, dropoff_time) AS minutes,
       lower(status) = 'delivered' AS done,
       lower(status) = 'failed' AS failed,
       regexp_matches(shipping_label_xml, '<trackingNumber>[^<]+</trackingNumber>', 'i') IS TRUE AS tracked
FROM deliveries
