"""Reference implementations of two corpus jobs in plain DuckDB SQL, used by the tests to verify results."""

EXACT_DEDUP_SQL = """
WITH normalized AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
FROM normalized
WINDOW equal AS (PARTITION BY content)
"""

# Water-filling: the level (words per unit of weight) is the maximum over all n of the level obtained
# by capping the n sources that saturate first.
SOURCE_MIX_SQL = r"""
WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER filled - source_size))
        / (sum(weight) OVER () - sum(weight) OVER filled + weight) AS level
    FROM sources
    WINDOW filled AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
), targets AS (
    SELECT source, source_size, least(weight * level, 3 * source_size) AS target, round(target)::BIGINT AS budget
    FROM sources, (SELECT max(level) AS level FROM levels)
), ordered AS (
    SELECT *, sum(size) OVER (PARTITION BY source ORDER BY md5('0:' || doc_id)) - size AS words_before FROM sizes
)
SELECT doc_id, size, source_size, target,
    (budget // greatest(source_size, 1) * size
        + least(size, greatest(budget % greatest(source_size, 1) - words_before, 0)))::BIGINT AS taken,
    ordered.source
FROM ordered JOIN targets ON ordered.source IS NOT DISTINCT FROM targets.source
"""
