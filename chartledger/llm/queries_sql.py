"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

EXACT_DUPLICATES = f"""
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text
    FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM folded WINDOW copies AS (PARTITION BY text)
"""

BOILERPLATE_FREE_DOCUMENTS = """
WITH split AS (
    SELECT *, string_split(text, chr(10)) AS lines, count(*) OVER (PARTITION BY source) AS pages
    FROM documents),
placed AS (
    SELECT doc_id, source, pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM split),
bare AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM placed),
counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS holders FROM bare),
judged AS (
    SELECT *, content != '' AND holders >= 5 AND holders / pages > 0.01 AS dropped FROM counted),
rebuilt AS (
    SELECT doc_id, count(*) FILTER (dropped) AS dropped_lines,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS rest
    FROM judged GROUP BY doc_id)
SELECT doc_id, rest AS text, lang, source, length(rest) AS n_chars,
       coalesce(dropped_lines, 0)::INTEGER AS lines_dropped
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

NEAREST_VECTORS = """
WITH usable AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT asked.vec_id AS query_id, offered.vec_id,
           list_dot_product(asked.vector, offered.vector)::BIGINT AS score
    FROM usable AS asked JOIN usable AS offered ON asked.vec_id != offered.vec_id
    WHERE asked.vec_id % 50 = 0)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""
