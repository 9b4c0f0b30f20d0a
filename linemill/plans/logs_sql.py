"""DuckDB reference queries for the log plans."""

from linemill.plans.common_sql import (
    SPACE,
    ascii_lower,
    fields,
    try_cast_integer,
    to_utc,
)
from linemill.plans.site import SITE_ROUTES, TARGET_SITE

_ROUTE_EXPR = f"if(contains(line, '{TARGET_SITE}'), 'target', 'other')"
_ROUTE_WHEN_CLAUSES = " ".join(
    f"WHEN contains(line, '{substring}') THEN '{route}'"
    for substring, route in SITE_ROUTES
)
_SELECT_WITH_POSITION = (
    "SELECT route, row_number() OVER (PARTITION BY route ORDER BY line) AS pos, line"
)
_TIMESTAMP_PATTERN = (
    r"\[\d\d/[A-Z][a-z][a-z]/\d{4}:\d\d:\d\d:\d\d [+-](0\d[0-5]\d|1[0-7][0-5]\d|1800)\]"
)
_REQUESTED_AT_EXPR = to_utc(
    "try_strptime(f[4] || ' ' || f[5], '[%d/%b/%Y:%H:%M:%S %z]')"
)

_WITH_REQUESTS = f"""
WITH lines AS (
    SELECT *, {fields("line", SPACE)} AS f FROM access_log WHERE line IS NOT NULL
), requests AS (
    SELECT line_id, f[1] AS client_ip, {_REQUESTED_AT_EXPR} AS requested_at,
           replace(f[6], '"', '') AS http_method, f[7] AS request_target,
           {try_cast_integer("f[9]", "INT", "[0-9]{3}")} AS status_code,
           {try_cast_integer("f[10]", "BIGINT", "[0-9]{1,18}")} AS bytes_sent,
           nullif(replace(f[11], '"', ''), '-') AS referrer,
           replace(array_to_string(f[12:], ' '), '"', '') AS user_agent
    FROM lines
    WHERE len(f) > 11 AND regexp_full_match(f[4] || ' ' || f[5], '{_TIMESTAMP_PATTERN}')
          AND requested_at IS NOT NULL
)"""

ROUTED_LINES = (
    f"SELECT {_ROUTE_EXPR} AS route, line FROM url_log WHERE line IS NOT NULL"
)

SORTED_ROUTED_LINES = f"{_SELECT_WITH_POSITION} FROM ({ROUTED_LINES})"

SORTED_LINES = """
SELECT line, row_number() OVER (ORDER BY line) AS pos FROM url_log WHERE line IS NOT NULL
"""

LINES_ROUTED_BY_RULES = f"""
SELECT line_id, CASE {_ROUTE_WHEN_CLAUSES} ELSE 'other' END AS route, line FROM url_log WHERE line IS NOT NULL
"""

ROUTED_HOSTS = rf"""
SELECT route, {ascii_lower("authority")} AS host,
       count(*) AS line_count, count(DISTINCT line) AS distinct_count
FROM (
    SELECT *, if(contains(line, '://'), substr(line, strpos(line, '://') + 3), line) AS rest,
           regexp_extract(rest, '^[^/?#: \t]*') AS authority
    FROM ({ROUTED_LINES})
)
GROUP BY route, host
"""

CLEANED_LINES = f"{_WITH_REQUESTS} SELECT line FROM lines WHERE len(f) > 11"

CLEANED_LINES_WITH_PATHS = (
    f"{_WITH_REQUESTS} SELECT file_path, line FROM lines WHERE len(f) > 11"
)

CLEANING_AUDIT = f"""{_WITH_REQUESTS}
SELECT file_path, len(f)::INT AS field_count, count(*) AS line_count,
       sum(strlen(line))::BIGINT AS byte_count, field_count > 11 AS kept
FROM lines GROUP BY file_path, field_count
"""

CLEANED_AND_ROUTED_LINES = f"""{_WITH_REQUESTS}
{_SELECT_WITH_POSITION} FROM (SELECT if(len(f) > 11, {_ROUTE_EXPR}, 'dropped') AS route, line FROM lines)
"""

REQUESTS = f"{_WITH_REQUESTS} SELECT * FROM requests"

HOURLY_REQUESTS = f"""{_WITH_REQUESTS}
SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS request_count,
       count(*) FILTER (status_code // 100 IN (4, 5)) AS error_count,
       coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent
FROM requests GROUP BY hour_start
"""

TOP_PAGES_PER_DAY = f"""{_WITH_REQUESTS}
SELECT request_date,
       (row_number() OVER (PARTITION BY request_date ORDER BY view_count DESC, page))::INT AS pos,
       page, view_count, visitor_count
FROM (
    SELECT requested_at::DATE AS request_date, split_part(request_target, '?', 1) AS page,
           count(*) AS view_count, count(DISTINCT client_ip) AS visitor_count
    FROM requests GROUP BY ALL
)
QUALIFY pos <= 20
"""

SESSIONS = f"""{_WITH_REQUESTS}, paused AS (
    SELECT *, epoch(requested_at) - lag(epoch(requested_at))
              OVER (PARTITION BY client_ip ORDER BY requested_at, line_id) AS pause
    FROM requests
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800)
              OVER (PARTITION BY client_ip ORDER BY requested_at, line_id) AS visit
    FROM paused
)
SELECT client_ip, min(requested_at) AS started_at, max(requested_at) AS ended_at,
       count(*) AS request_count,
       first(request_target ORDER BY requested_at, line_id) AS entry_target,
       last(request_target ORDER BY requested_at, line_id) AS exit_target
FROM numbered GROUP BY client_ip, visit
"""
