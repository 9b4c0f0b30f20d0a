"""DuckDB reference queries for the file plans. DuckDB cannot decode the files' invalid UTF-8."""

from linemill.plans.common_sql import FILE_NAME, FOLDER, IS_HIDDEN, to_utc

_WITH_LATEST = """
WITH latest AS (
    SELECT DISTINCT * FROM file_listing WHERE listed_at = (SELECT max(listed_at) FROM file_listing)
)"""

PROSE_LINES = "SELECT line FROM text_lines WHERE line IS NOT NULL"

ALL_FILES = f"""
SELECT file_path, {FILE_NAME} AS file_name, octet_length(file_bytes) AS byte_count,
       date_trunc('second', {to_utc("modified_at")}) AS modified_at
FROM small_files
"""

READABLE_FILES = f"""
SELECT file_path, octet_length(file_bytes) AS byte_count,
       date_trunc('millisecond', {to_utc("modified_at")}) AS modified_at
FROM small_files WHERE byte_count > 0 AND NOT {IS_HIDDEN}
"""

FOLDER_USAGE = f"""{_WITH_LATEST}
SELECT array_to_string(segments[:depth], '/') AS folder, count(*) AS file_count,
       coalesce(sum(byte_count), 0)::BIGINT AS total_bytes,
       {to_utc("max(modified_at)")} AS newest_modified_at
FROM (
    SELECT *, unnest(range(1, len(segments))) AS depth
    FROM (SELECT *, string_split(file_path, '/') AS segments FROM latest)
)
GROUP BY folder
"""

SMALL_FILE_SAVINGS = f"""{_WITH_LATEST}
SELECT *, small_count - greatest((small_bytes + 20971519) // 20971520, 1) AS files_saved
FROM (
    SELECT {FOLDER} AS folder, count(*) AS file_count, count(small) AS small_count,
           coalesce(sum(small), 0)::BIGINT AS small_bytes
    FROM (SELECT *, if(byte_count BETWEEN 0 AND 20971519, byte_count, NULL) AS small FROM latest)
    GROUP BY folder
)
WHERE files_saved > 0
"""

LISTING_CHANGES = f"""
WITH listed AS (
    SELECT DISTINCT *, dense_rank() OVER (ORDER BY listed_at) AS number FROM file_listing
), compared AS (
    SELECT file_path, number,
           CASE WHEN old.listed_at IS NULL THEN 'added' WHEN new.listed_at IS NULL THEN 'removed'
                WHEN old.byte_count IS DISTINCT FROM new.byte_count
                  OR old.modified_at IS DISTINCT FROM new.modified_at THEN 'changed'
           END AS change_kind,
           old.byte_count AS old_bytes, new.byte_count AS new_bytes
    FROM listed new
    FULL JOIN (SELECT * REPLACE (number + 1 AS number) FROM listed) old USING (file_path, number)
)
SELECT file_path, {to_utc("listed_at")} AS listed_at, change_kind, old_bytes, new_bytes
FROM compared JOIN (SELECT DISTINCT number, listed_at FROM listed) USING (number)
WHERE number > 1 AND change_kind IS NOT NULL
"""
