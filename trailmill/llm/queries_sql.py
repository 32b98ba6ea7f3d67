"""DuckDB reference queries for the jobs that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_WORDS.format(_LOWERED)} AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[n:n + 2], ' ')
                   FOR n IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n_shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * n_shared >= 90 * (a.n_shingles + b.n_shingles - n_shared)
), reached(doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = reached_id
)
SELECT doc_id, n_shingles,
       (SELECT min(reached_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id
FROM sizes
"""

REPEAT_REMOVAL = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS.format("text")} AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           unnest([array_to_string(words[n:n + 34], ' ')
                   FOR n IN range(1, len(words) - 33)]) AS starting_here
    FROM texts
), judged AS (
    SELECT *, count(starting_here) OVER (PARTITION BY starting_here) > 1 AS repeats FROM placed
), covered AS (
    SELECT doc_id, word, place,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

SPELLING_GROUPS = f"""
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all({_LOWERED}, '[a-zÀ-ÿ]+')) AS word FROM documents)
    WHERE length(word) >= 6 GROUP BY word HAVING n >= 5
), gapped AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM words, range(length(word)) places(place)
), near AS (
    SELECT a.word, b.word AS other FROM gapped a JOIN gapped b USING (place, rest)
    WHERE a.word <> b.word
    UNION SELECT word, rest FROM gapped
    UNION SELECT rest, word FROM gapped
), rivals AS (
    SELECT near.word, count(*) AS n_near, max(n) AS best_n,
           first(other ORDER BY n DESC, other) AS best
    FROM near JOIN words ON words.word = other GROUP BY near.word
), forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           if(best_n >= 5 * n, best, NULL) AS form, if(best_n >= 5 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN rivals USING (word)
), chains(word, root, next) AS (
    SELECT word, word, form FROM forms
    UNION ALL
    SELECT chains.word, forms.word, form FROM chains JOIN forms ON forms.word = next
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word) WHERE next IS NULL
"""
