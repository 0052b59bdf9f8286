"""DuckDB SQL equivalents of the `plans.ingest` queries that do not require archive extraction."""

MATCH_SOURCES = """
    SELECT coalesce(zip_path, path) AS path, dataset_id, commodity,
           CASE WHEN zip_path IS NULL THEN 'unregistered' WHEN content IS NULL THEN 'missing'
                ELSE 'matched' END AS status,
           octet_length(content) AS size_bytes
    FROM source_registry FULL JOIN landed_archives ON zip_path = path
"""

FILE_DIGESTS = """
    SELECT path, octet_length(content) AS size_bytes, sha256(content) AS sha256,
           count(*) OVER (PARTITION BY content) AS copies
    FROM landed_archives
"""
