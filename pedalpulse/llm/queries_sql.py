"""Brute-force DuckDB SQL reference implementations of selected corpus queries."""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, d.vec_id, list_dot_product(q.v, d.v)::BIGINT AS score
        FROM vectors q JOIN vectors d ON q.vec_id <> d.vec_id
        WHERE q.vec_id % 20 = 0)
    SELECT query_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= 20"""

DEDUPLICATED_LINES = r"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, (unnest(range(len(parts))))::INTEGER AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
    windows AS (
        SELECT doc_id, number AS first, lead(number, 2) OVER text AS last,
            [line, lead(line) OVER text, lead(line, 2) OVER text] AS content
        FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
        WINDOW text AS (PARTITION BY doc_id ORDER BY number)),
    later AS (
        SELECT * FROM windows WHERE last IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first) > 1),
    covered AS (
        SELECT DISTINCT doc_id, unnest(range(first, last + 1))::INTEGER AS number FROM later),
    spans AS (
        SELECT doc_id, run, concat(min(number), '-', max(number)) AS span
        FROM (
            SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS run
            FROM covered)
        GROUP BY doc_id, run),
    kept AS (
        SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS rest
        FROM lines ANTI JOIN covered USING (doc_id, number) GROUP BY 1)
    SELECT doc_id, coalesce(rest, left(text, 0)) AS text, coalesce(removed, '') AS removed_lines
    FROM documents LEFT JOIN kept USING (doc_id)
    LEFT JOIN (SELECT doc_id, string_agg(span, ',' ORDER BY run) AS removed FROM spans GROUP BY 1)
        USING (doc_id)"""

NEAR_DUPLICATES = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    placed AS (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM worded),
    shingles AS (
        SELECT DISTINCT doc_id,
            concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
        FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY row_number() OVER text <= greatest(n - 2, 1)),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY 1),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT one, other
        FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared.size >= 85 * (a.size + b.size - shared.size)),
    reached (doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
        doc_id = min(other) AS kept
    FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size"""
