"""Brute-force reference implementations of the corpus queries in DuckDB SQL."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')"""

_FINITE_VECTORS_SQL = """
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)"""

_COMPONENTS_CTE = """
reached(id, root) AS (
    SELECT id, other FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.root
),
components AS (SELECT id, min(root) AS root FROM reached GROUP BY id)"""

EMBEDDING_GROUPS_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT *, sqrt(list_dot_product(vector, vector)) AS norm FROM ({_FINITE_VECTORS_SQL})
),
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE a.norm > 0 AND b.norm > 0 AND list_dot_product(a.vector, b.vector) / (a.norm * b.norm) >= 0.98
),{_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.id = vec_id) AS n_links,
    coalesce(root, vec_id) AS component_id, component_id = vec_id AS kept
FROM embeddings LEFT JOIN components ON id = vec_id
"""

NEAREST_EMBEDDINGS_SQL = f"""
WITH stepped AS (SELECT vec_id, [floor(256 * x) FOR x IN vector] AS vector FROM ({_FINITE_VECTORS_SQL})),
scored AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_dot_product(q.vector, d.vector)::BIGINT AS score
    FROM stepped q JOIN stepped d ON q.vec_id <> d.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

TEXT_GROUPS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS id, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
),
links AS (
    SELECT id, other FROM shared JOIN sizes a ON a.doc_id = id JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)
),{_COMPONENTS_CTE}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(root, doc_id) AS component_id, component_id = doc_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON id = doc_id
"""

# The baseline columns of the language-model scores. A space is the end-of-document token, since it cannot be a word.
# DuckDB has no CRC-32, so a ``folds`` table must identify the held-out documents.
WORD_COUNT_SCORES_SQL = f"""
WITH split AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL}, ' ')) AS token FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS uses FROM split WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(uses)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
    sum(log10((coalesce(uses, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM split LEFT JOIN counts USING (token), totals GROUP BY ALL
"""
