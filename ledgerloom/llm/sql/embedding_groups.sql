WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(value), false) FOR value IN embedding])
      AND list_bool_or([value <> 0 FOR value IN embedding])
),
links AS (
    SELECT ours.vec_id, theirs.vec_id AS other
    FROM usable ours JOIN usable theirs ON ours.label = theirs.label AND ours.vec_id <> theirs.vec_id
    WHERE CASE WHEN len(ours.vector) = len(theirs.vector) THEN list_cosine_similarity(ours.vector, theirs.vector) END >= 0.98
),
reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id,
       vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
