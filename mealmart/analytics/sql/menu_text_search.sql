SELECT item_id, name, count(*)::INT AS matched_terms, sum(tf)::BIGINT AS score,
       rank() OVER (ORDER BY sum(tf) DESC) AS score_rank
FROM {{menu_term_index}}
JOIN menu_items USING (item_id)
WHERE term IN ('jalapeno', 'tofu', 'crepe')
GROUP BY item_id, name
