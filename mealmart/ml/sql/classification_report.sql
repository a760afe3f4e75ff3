WITH guess AS (SELECT failed::INT AS actual, (NOT tracked)::INT AS predicted FROM {{known_deliveries}}),
counts AS (
    SELECT class,
           (SELECT count(*) FROM guess WHERE actual = class AND predicted = class) AS hits,
           (SELECT count(*) FROM guess WHERE predicted = class) AS claims,
           (SELECT count(*) FROM guess WHERE actual = class) AS size
    FROM (SELECT actual AS class FROM guess UNION SELECT predicted FROM guess)
),
scores AS (
    SELECT *, if(claims = 0, 0, hits / claims) AS p, if(size = 0, 0, hits / size) AS r,
           if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM counts
)
SELECT * FROM (
    SELECT class::VARCHAR AS label, p AS "precision", r AS recall, f AS f1, size AS support FROM scores
    UNION ALL
    SELECT 'accuracy', sum(hits) / sum(size), sum(hits) / sum(size), sum(hits) / sum(size), sum(size)::BIGINT FROM scores
    UNION ALL
    SELECT 'macro avg', avg(p), avg(r), avg(f), sum(size)::BIGINT FROM scores
    UNION ALL
    SELECT 'weighted avg', weighted_avg(p, size), weighted_avg(r, size), weighted_avg(f, size), sum(size)::BIGINT FROM scores
)
WHERE support IS NOT NULL
