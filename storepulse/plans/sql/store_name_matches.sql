-- levenshtein counts bytes, so each pair's characters are first mapped to single bytes.
WITH names AS (
    SELECT tienda, folded(tienda) AS folded, count(*) FILTER (sheet = 'results') AS known_rows,
           count(*) FILTER (sheet IN ('leads', 'visits')) AS row_count
    FROM {store_mentions}
    GROUP BY tienda
),
pairs AS (
    SELECT u.tienda, k.tienda AS suggestion, k.known_rows,
           array_to_string(list_distinct(split(u.folded || k.folded, '')), '') AS letters,
           array_to_string([chr(n::INTEGER) FOR n IN range(1, 128)], '') AS bytes,
           levenshtein(translate(u.folded, letters, bytes),
               translate(k.folded, letters, bytes))::INTEGER
               AS distance
    FROM names u, names k
    WHERE u.known_rows = 0 AND k.known_rows > 0 AND abs(length(u.folded) - length(k.folded)) <= 1
),
best AS (
    SELECT tienda, suggestion, distance FROM pairs WHERE distance <= 1
    QUALIFY row_number() OVER (PARTITION BY tienda
        ORDER BY distance, known_rows DESC, suggestion) = 1
)
SELECT tienda, row_count, suggestion, distance
FROM names LEFT JOIN best USING (tienda)
WHERE known_rows = 0 AND row_count > 0
