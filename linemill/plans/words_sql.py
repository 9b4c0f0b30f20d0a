"""DuckDB reference queries defining the expected results of the word plans."""

from linemill.plans.common_sql import FOLDER, SPACE, fields, to_utc

_WITH_WORDS = f"""
WITH words AS (
    SELECT line_id, file_path, {FOLDER} AS folder, modified_at,
           unnest({fields("line", SPACE)}) AS word
    FROM text_lines WHERE line IS NOT NULL
)"""

LINE_WORDS = f"{_WITH_WORDS} SELECT line_id, word FROM words"

WORD_COUNTS = f"{_WITH_WORDS} SELECT word, count(*) AS cnt FROM words GROUP BY word"

SORTED_WORD_COUNTS = (
    f"SELECT *, row_number() OVER (ORDER BY word) AS pos FROM ({WORD_COUNTS})"
)

WORD_COUNTS_WITH_LAST_SEEN = f"""{_WITH_WORDS}
SELECT word, count(*) AS cnt, {to_utc("max(modified_at)")} AS last_seen_at FROM words GROUP BY word
"""

MERGED_SHARD_COUNTS = f"""{_WITH_WORDS}
SELECT word, sum(n)::BIGINT AS cnt, count(*) AS shard_count, max(n) AS max_shard_cnt
FROM (SELECT word, count(*) AS n FROM words GROUP BY word, file_path)
GROUP BY word
"""

DOCUMENT_WORD_COUNTS = rf"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(
        regexp_replace(regexp_replace(text, '\r\n?', chr(10), 'g'), '\n$', ''), chr(10))) AS line
    FROM documents WHERE text <> ''
)
SELECT word, count(*) AS cnt, count(DISTINCT doc_id) AS doc_count
FROM (SELECT doc_id, unnest({fields("line", SPACE)}) AS word FROM lines)
GROUP BY word
"""

VOCABULARY_BY_FREQUENCY = f"""
SELECT word, cnt, row_number() OVER ranking AS pos,
       sum(cnt) OVER ranking / sum(cnt) OVER () AS coverage
FROM ({WORD_COUNTS}) WHERE word <> ''
WINDOW ranking AS (ORDER BY cnt DESC, word)
"""

TOP_FOLDER_WORDS = f"""{_WITH_WORDS}
SELECT folder, (row_number() OVER (PARTITION BY folder ORDER BY cnt DESC, word))::INT AS pos,
       word, cnt, (sum(cnt) OVER (PARTITION BY word))::BIGINT AS overall_cnt
FROM (SELECT folder, word, count(*) AS cnt FROM words WHERE word <> '' GROUP BY ALL)
QUALIFY pos <= 20
"""

WORD_INDEX = f"""{_WITH_WORDS}
SELECT word, file_path, count(*) AS cnt, count(DISTINCT line_id) AS line_count,
       min(line_id) AS first_line_id, count(*) OVER (PARTITION BY word) AS file_count
FROM words WHERE word <> '' GROUP BY word, file_path
"""
