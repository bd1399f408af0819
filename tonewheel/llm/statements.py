"""Brute-force DuckDB SQL reference queries for selected reports over the standard tables."""

QUALITY_VERDICTS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        string_split(body, chr(10)) AS lines,
        [line FOR line IN lines IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS filled
    FROM documents
), places AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), triples AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM places WINDOW w AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM triples WHERE triple IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, triple) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY 1
), measures AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len([word FOR word IN words IF NOT regexp_matches(word, '\p{L}')]) AS n_letterless,
        len(filled) AS n_lines,
        len(filled) - len(list_distinct(filled)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND 100 * n_symbols <= 20 * n_words
        AND n_capitals <= 2 * n_words
        AND 100 * n_dup_lines <= 50 * n_lines
        AND 100 * n_letterless <= 30 * n_words
        AND word_chars BETWEEN 2.5 * n_words AND 12 * n_words AS kept
FROM measures
"""

# Requires the CTEs nodes (row_no, id) and links (row_no, other), with edges in both directions.
_COMPONENTS = """
reach(row_no, id) AS (
    SELECT row_no, id FROM nodes
    UNION
    SELECT other, id FROM reach JOIN links USING (row_no)
), components AS (
    SELECT row_no, min(id) AS component_id,
        (SELECT count(*) FROM links WHERE links.row_no = reach.row_no) AS n_links
    FROM reach GROUP BY row_no
)
"""

JACCARD_GROUPS = rf"""
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id AS id,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT row_no, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM nodes
), shingles AS (
    SELECT DISTINCT row_no, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM places WINDOW w AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS n FROM shingles
), links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.row_no <> b.row_no
    GROUP BY a.row_no, b.row_no, a.n, b.n
    HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))
), {_COMPONENTS}
SELECT id AS doc_id, (SELECT count(*) FROM sized WHERE sized.row_no = nodes.row_no) AS n_shingles,
    component_id, n_links
FROM nodes JOIN components USING (row_no)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other FROM usable a JOIN usable b ON a.row_no <> b.row_no
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.9 END
), {_COMPONENTS}
SELECT id AS vec_id, n_links, component_id, id IS NOT DISTINCT FROM component_id AS kept
FROM nodes JOIN components USING (row_no)
"""
