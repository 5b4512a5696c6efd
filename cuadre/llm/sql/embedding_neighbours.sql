-- The five nearest other embeddings, by cosine, of each one whose id is divisible by 50.
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_cosine_similarity(asked.vector, other.vector) AS score
    FROM usable AS asked JOIN usable AS other ON asked.vec_id <> other.vec_id AND len(asked.vector) = len(other.vector)
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
