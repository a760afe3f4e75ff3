WITH basket AS (
    SELECT DISTINCT request_id, if(json_valid(items_json), items_json, NULL) -> '$[*]' AS entries
    FROM order_requests
),
entry AS (
    SELECT request_id, generate_subscripts(entries, 1)::INT AS entry_no, unnest(entries) AS fields
    FROM basket
)
SELECT request_id,
       entry_no,
       TRY_CAST(regexp_extract(fields ->> '/item_id', '^-?[0-9]+$') AS BIGINT) AS item_id,
       TRY_CAST(regexp_extract(fields ->> '/qty', '^-?[0-9]+$') AS INT) AS qty
FROM entry
