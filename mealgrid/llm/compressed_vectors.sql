-- Product quantization by plain distances: four parts, 256 entries, four passes.
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector, len(embedding) // 4 AS width
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), pieces AS (
    SELECT vec_id, label, part, vector[part * width + 1 : (part + 1) * width] AS piece
    FROM vectors, range(4) AS parts(part)
), codebooks(pass, part, code, entry) AS (
    SELECT 0, part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS code, piece
    FROM pieces
    QUALIFY code < 256
    UNION ALL
    SELECT pass + 1, part, code, CASE WHEN members IS NULL THEN entry ELSE
        [floor(list_sum([member[i] FOR member IN members]) / len(members))::BIGINT FOR i IN range(1, len(entry) + 1)] END
    FROM (
        SELECT pass, part, code, entry, list(piece) FILTER (closeness = 1) AS members
        FROM (
            SELECT *, row_number() OVER (PARTITION BY vec_id, part ORDER BY list_distance(piece, entry), code) AS closeness
            FROM codebooks JOIN pieces USING (part)
            WHERE pass < 4
        )
        GROUP BY ALL
    )
), nearest AS (
    SELECT vec_id, label, part, code, round(list_distance(piece, entry) ** 2)::BIGINT AS distance
    FROM codebooks JOIN pieces USING (part)
    WHERE pass = 4
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, code) = 1
)
SELECT vec_id, string_agg(printf('%02x', code), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error,
    (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(array_to_string(entry, ','), ',' ORDER BY part, code)) FROM codebooks WHERE pass = 4)
        AS codebooks_sha256
FROM nearest
GROUP BY vec_id, label
