WITH profile AS (
    SELECT *, if(json_valid(preferences_json), preferences_json, NULL) AS likes
    FROM {{customer_history}}
),
opinion AS (
    SELECT customer_id, round((sum(rating) * 100000 // count(*))::BIGINT * 0.00001, 4) AS stars
    FROM (SELECT DISTINCT * FROM reviews)
    GROUP BY ALL
)
SELECT customer_id,
       (DATE '2025-07-01' - created_at::DATE)::INT AS days_as_customer,
       CASE (likes -> '/spicy')::VARCHAR WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS likes_spicy,
       CASE json_type(likes, '/favorite_cuisines')
           WHEN 'ARRAY' THEN json_array_length(likes, '/favorite_cuisines')
           WHEN 'OBJECT' THEN len(json_keys(likes, '/favorite_cuisines'))
           ELSE if(json_exists(likes, '/favorite_cuisines'), 1, NULL)
       END::INT AS favorite_cuisines_count,
       placed AS total_orders,
       received AS delivered_orders,
       called_off AS cancelled_orders,
       stars::DECIMAL(14, 4) AS avg_feedback_rating,
       spent AS total_spent,
       ifnull(COLUMNS('^pm_.*'), 0)::DECIMAL(5, 4) AS '\0',
       ifnull(tracking_share_pct * 0.01, 0)::DECIMAL(5, 4) AS tracking_share,
       retention_category,
       (ordered_lately IS TRUE)::INT AS is_active_recent_60d
FROM profile
JOIN (SELECT customer_id, retention_category FROM {{spend_by_retention}}) USING (customer_id)
LEFT JOIN opinion USING (customer_id)
LEFT JOIN {{payment_mix}} USING (customer_id)
LEFT JOIN {{customer_tracking_share}} USING (customer_id)
