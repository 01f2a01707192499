"""DuckDB reference SQL for the queries with fully specified results. Expects views named after the tables."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER = "translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_IS_FINITE = "len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0"
# Bitwise CRC-32 of the id string; 3988292384 is the reflected polynomial.
_ID_CRC32 = """xor(4294967295, list_reduce(
    flatten([[ord(digit)::BIGINT >> bit & 1 FOR bit IN range(8)] FOR digit IN string_split(doc_id::TEXT, '')]),
    lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384), 4294967295))"""

TOP_K_SEARCH = f"""
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
        FROM embeddings WHERE {_IS_FINITE}
    ), scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 5
"""

LINE_DEDUP = rf"""
    WITH split AS (
        SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
    ), lines AS (
        SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
    ), keyed AS (
        SELECT *, {_LOWER.format(text=r"regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g')")} AS line_key
        FROM lines
    ), common AS (
        SELECT line_key, true AS dropped FROM keyed WHERE line_key <> '' GROUP BY 1 HAVING count(DISTINCT doc_id) >= 10
    )
    SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (dropped IS NULL), '')) AS kept_sha256
    FROM keyed LEFT JOIN common USING (line_key) GROUP BY doc_id
"""

WARC_ROUND_TRIP = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
               max(page_id) OVER (PARTITION BY html) AS original,
               payload_bytes >= 1000 AND page_id < original AS revisits
        FROM pages
    )
    SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
           if(revisits, original, NULL) AS refers_to
    FROM payloads
"""

SUBSTRING_DEDUP = f"""
    WITH split AS (
        SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents
    ), words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split
    ), windows AS (
        SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS run
        FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    ), judged AS (
        SELECT *, run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeated FROM windows
    ), covered AS (
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY position ROWS 12 PRECEDING) AS removed
        FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

ADD_ONE_TOKEN_SCORES = f"""
    WITH tokens AS (
        SELECT doc_id, {_ID_CRC32} % 7 = 2 AS held_out,
               unnest(list_append({_WORDS.format(text=_LOWER.format(text="text"))}, '')) AS token
        FROM documents
    ), counts AS (
        SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
    )
    SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
           (SELECT sum(n) FROM counts)::BIGINT AS train_tokens,
           sum(log10((coalesce(n, 0) + 1) / (SELECT sum(n) + count(*) + 1 FROM counts))) AS base_score
    FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""
