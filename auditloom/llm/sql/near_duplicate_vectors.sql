-- Each embedding's links and group, from the cosines of all pairs of a label.
WITH RECURSIVE
    usable AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector
        FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(part), false) FOR part IN embedding])
            AND list_bool_or([part <> 0 FOR part IN embedding])
    ),
    links AS (
        SELECT one.vec_id, other.vec_id AS other_id
        FROM usable AS one
        JOIN usable AS other ON one.label = other.label AND len(one.vector) = len(other.vector)
        WHERE one.vec_id <> other.vec_id
            AND list_cosine_similarity(one.vector, other.vector) >= 0.93
    ),
    reached (vec_id, origin) AS (
        SELECT vec_id, vec_id FROM embeddings
        WHERE vec_id NOT IN (SELECT vec_id FROM links WHERE other_id < vec_id)
        UNION
        SELECT other_id, origin FROM reached JOIN links USING (vec_id)
    )
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(origin) AS component_id,
    vec_id = min(origin) AS kept
FROM reached
GROUP BY vec_id
