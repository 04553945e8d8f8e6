"""Brute-force DuckDB reference queries for some of the corpus jobs, used by the tests to verify job output."""

_WORDS_CTE = r"""
    split AS (
        SELECT doc_id, text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)"""

REPEATED_PASSAGES = f"""
    WITH {_WORDS_CTE},
    windows AS (
        SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS passage FROM placed
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
    starts AS (
        SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM windows),
    covered AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM starts)
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

BASE_RULE_COUNTS = rf"""
    WITH {_WORDS_CTE},
    triples AS (
        SELECT *, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS triple FROM placed
        WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
    starts AS (SELECT *, count(triple) OVER (PARTITION BY doc_id, triple) > 1 AS repeats FROM triples),
    covered AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS repeated FROM starts),
    by_words AS (
        SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
            count(word) FILTER (repeated) AS n_repeat_words
        FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id),
    by_lines AS (
        SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
            [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
                AS lines
        FROM documents)
    SELECT doc_id, n_words, word_chars, n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM by_words JOIN by_lines USING (doc_id)"""

COSINE_COMPONENTS = """
    WITH RECURSIVE usable AS (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
            AND len([x FOR x IN embedding IF x <> 0]) > 0),
    links AS (
        SELECT a.vec_id, b.vec_id AS other FROM usable a, usable b
        WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95),
    reached(vec_id, root) AS (
        SELECT vec_id, vec_id FROM embeddings
        UNION SELECT other, root FROM reached JOIN links USING (vec_id) WHERE root < other)
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
        min(root) AS component_id, vec_id = min(root) AS kept
    FROM reached GROUP BY vec_id"""
