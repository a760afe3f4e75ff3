SELECT term, item_id, count(*) AS tf
FROM (
    SELECT item_id,
           unnest(regexp_split_to_array(strip_accents(lower(concat(name, ' ', description))), '[^\pL\p{Nd}]+')) AS term
    FROM menu_items
)
WHERE term <> ''
GROUP BY ALL
