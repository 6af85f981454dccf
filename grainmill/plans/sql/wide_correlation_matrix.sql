WITH positions AS (
    SELECT unnest(range(max(len(embedding))))::INT AS position FROM embeddings
), pairs AS (
    SELECT a.position AS position_a, b.position AS position_b,
           embedding[a.position + 1]::DOUBLE AS x, embedding[b.position + 1]::DOUBLE AS y
    FROM embeddings, positions a, positions b
    WHERE a.position <= b.position
), usable AS (
    SELECT position_a, position_b, CASE WHEN isfinite(x) AND isfinite(y) THEN x END AS x,
           CASE WHEN isfinite(x) AND isfinite(y) THEN y END AS y
    FROM pairs
)
SELECT position_a, position_b, count(x) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS corr
FROM usable
GROUP BY position_a, position_b
