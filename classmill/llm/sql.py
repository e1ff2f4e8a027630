"""DuckDB reference implementations of the corpus queries, where SQL can express them.

The statements favor readability and share no code with the operators. For queries that also
return model predictions, they cover only the rule-based columns.
"""

_TEXT_EXPR = "coalesce(text, '')"
_LOWER_TEXT_EXPR = f"translate({_TEXT_EXPR}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_EXPR}, {_WORD}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sharing AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
    SELECT one, other
    FROM sharing JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)),
reachable(doc_id, node) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, other FROM reachable JOIN links ON one = node)
SELECT doc_id, n_shingles,
    (SELECT min(node) FROM reachable WHERE reachable.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes"""

REPETITION_COUNTS = f"""
WITH worded AS (
    SELECT row_number() OVER () AS row, doc_id, {_TEXT_EXPR} AS text,
        regexp_extract_all({_TEXT_EXPR}, {_WORD}) AS words,
        [line FOR line IN string_split({_TEXT_EXPR}, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents),
windows AS (
    SELECT row, unnest(range(1, len(words) - 1)) AS start,
        unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS three
    FROM worded),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY row, three) > 1),
covered AS (
    SELECT row, count(DISTINCT start + step) AS repeats
    FROM repeated, range(3) AS steps(step) GROUP BY row)
SELECT doc_id, len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (row)"""

SOURCE_SIZES = f"""
SELECT doc_id, len(regexp_extract_all({_TEXT_EXPR}, {_WORD})) AS size,
    (sum(size) OVER (PARTITION BY source))::bigint AS source_size
FROM documents"""

_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = (
    rf"""({_SECRET_KEYWORDS})["'']?\x20*[:=]\x20*["'']?([a-z0-9+/_.=-]+)"""
)

PATTERN_SECRET_COUNTS = f"""
SELECT doc_id,
    len([x FOR x IN regexp_extract_all({_LOWER_TEXT_EXPR}, '{_ASSIGNMENT_PATTERN}', 2) IF len(x) >= 12]) AS n_assign,
    len([x FOR x IN regexp_extract_all({_TEXT_EXPR}, 'AKIA[A-Z0-9]+') IF len(x) >= 18]) AS n_access,
    len([x FOR x IN regexp_extract_all({_TEXT_EXPR}, '[0-9a-f]+') IF len(x) >= 16]) AS n_hex
FROM documents"""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::double) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_inner_product(query.vector, other.vector)::bigint AS score
    FROM vectors query JOIN vectors other ON other.vec_id <> query.vec_id
    WHERE query.vec_id % 50 = 0)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::int AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5"""
