SELECT ifnull(tiers.spelling, 'Unknown') AS tier,
       if(placed IS NULL, 'Inactive', classed.retention_category) AS retention_category,
       count(*) AS customers,
       count(*) FILTER (ordered_lately) AS active_60d,
       sum(classed.total_spent)::DECIMAL(20, 2) AS total_spent
FROM {{customer_history}}
JOIN {{spend_by_retention}} classed USING (customer_id)
LEFT JOIN (VALUES ('Bronze'), ('Silver'), ('Gold'), ('Platinum')) tiers (spelling)
       ON lower(tiers.spelling) = lower(loyalty_status)
GROUP BY 1, 2
