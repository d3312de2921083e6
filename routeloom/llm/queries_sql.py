"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EXACT_COPY_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bytes
    FROM documents
), grouped AS (
    SELECT doc_id, bytes,
           first_value(doc_id) OVER (PARTITION BY bytes ORDER BY n_chars DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY bytes) AS group_size
    FROM normalised
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(bytes) AS text_sha256
FROM grouped
"""
