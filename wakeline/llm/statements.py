"""DuckDB reference SQL defining the expected results of selected queries. Not designed to scale."""

SUBSTRING_DEDUP_SQL = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
    ), windows AS (
        SELECT *, count(*) OVER ahead AS width, string_agg(word, ' ') OVER ahead AS passage
        FROM placed
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place
                         ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    ), judged AS (
        SELECT doc_id, word, place,
               width = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
               AS repeats
        FROM windows
    ), covered AS (
        SELECT *,
               bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
        FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), ''))
           AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

JACCARD_GROUPS_SQL = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), shingles AS (
        SELECT doc_id, unnest(list_distinct([
            array_to_string(words[i + 1 : i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))
        ])) AS shingle
        FROM split WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), shared AS (
        SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ), links AS (
        SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * n >= 75 * (x.n_shingles + y.n_shingles - n)
    ), reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON a = other
    )
    SELECT doc_id, n_shingles, min(other) AS component_id
    FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha256(coalesce(html, '')) AS payload_digest
        FROM pages
    ), referring AS (
        SELECT *, CASE WHEN payload_bytes >= 100
                  THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END
                  AS refers_to
        FROM payloads
    )
    SELECT page_id, payload_bytes, payload_digest,
           if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM referring
"""
