WITH steps AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS embedding
    FROM embeddings
    WHERE len(embedding) > 0
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id,
           CAST(list_inner_product(q.embedding, v.embedding) AS BIGINT) AS score
    FROM steps q JOIN steps v ON q.vec_id != v.vec_id AND len(q.embedding) = len(v.embedding)
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
