"""DuckDB reference queries defining the expected results of the traffic plans."""

from linemill.plans.common_sql import TAB, ascii_lower, fields, try_cast_integer, to_utc
from linemill.plans.site import TARGET_SITE

# Defines the CTEs ``parsed`` (all lines) and ``records`` (valid lines only).
WITH_RECORDS = f"""
WITH RECURSIVE parsed AS (
    SELECT *, f[2] AS phone,
           {try_cast_integer("f[-3]", "BIGINT")} AS up_flow, {try_cast_integer("f[-2]", "BIGINT")} AS down_flow
    FROM (SELECT *, {fields("line", TAB)} AS f FROM flow_log)
), records AS (
    SELECT *, up_flow + down_flow AS sum_flow,
           CASE left(phone, 3) WHEN '136' THEN 0 WHEN '137' THEN 1 WHEN '138' THEN 2
                WHEN '139' THEN 3 ELSE 4 END AS bucket
    FROM parsed WHERE up_flow IS NOT NULL AND down_flow IS NOT NULL
)"""

_FLOW_SUMS = """sum(up_flow)::BIGINT AS up_flow, sum(down_flow)::BIGINT AS down_flow,
       sum(sum_flow)::BIGINT AS sum_flow"""
_FLOW_COLUMNS = "phone, up_flow, down_flow, sum_flow"
_ORDER_BY_TRAFFIC_DESC = "ORDER BY sum_flow DESC, phone, up_flow"
_DAILY_TOTALS_CTE = """days AS (
    SELECT phone, bucket, log_date, sum(sum_flow)::BIGINT AS day_flow FROM records GROUP BY ALL
)"""

RECORDS = f"{WITH_RECORDS} SELECT line_id, {_FLOW_COLUMNS} FROM records"

DATED_RECORDS = f"{WITH_RECORDS} SELECT line_id, log_date, {_FLOW_COLUMNS} FROM records"

RECORD_BUCKETS = f"{WITH_RECORDS} SELECT line_id, phone, bucket FROM records"

DISTINCT_RECORDS = (
    f"{WITH_RECORDS} SELECT DISTINCT line, phone, up_flow, down_flow FROM records"
)

TOTALS = f"{WITH_RECORDS} SELECT phone, {_FLOW_SUMS} FROM records GROUP BY phone"

SORTED_TOTALS = f"SELECT *, row_number() OVER (ORDER BY phone) AS pos FROM ({TOTALS})"

BUCKETED_TOTALS = (
    f"{WITH_RECORDS} SELECT phone, {_FLOW_SUMS}, bucket FROM records GROUP BY ALL"
)

SORTED_BUCKETED_TOTALS = f"""
SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY phone) AS pos FROM ({BUCKETED_TOTALS})
"""

SORTED_RECORDS = f"""{WITH_RECORDS}
SELECT row_number() OVER ({_ORDER_BY_TRAFFIC_DESC}) AS pos, {_FLOW_COLUMNS} FROM records
"""

SORTED_BUCKETED_RECORDS = f"""{WITH_RECORDS}
SELECT bucket, row_number() OVER (PARTITION BY bucket {_ORDER_BY_TRAFFIC_DESC}) AS pos, {_FLOW_COLUMNS}
FROM records
"""

RANKED_TOTALS = f"""
SELECT *, row_number() OVER ranking AS pos, (sum(sum_flow) OVER ranking)::BIGINT AS running_flow
FROM ({TOTALS}) WINDOW ranking AS ({_ORDER_BY_TRAFFIC_DESC})
"""

REJECTED_LINES = f"""{WITH_RECORDS}
SELECT line_id, file_path, row_number() OVER (PARTITION BY file_path ORDER BY line_id) AS line_no,
       CASE WHEN line IS NULL THEN 'null_line' WHEN len(f) < 3 THEN 'too_few_fields'
            WHEN up_flow IS NULL THEN 'bad_up' WHEN down_flow IS NULL THEN 'bad_down' END AS reason,
       line
FROM parsed QUALIFY reason IS NOT NULL
"""

FILE_OUTCOMES = f"""{WITH_RECORDS}, files AS (
    SELECT file_path, count(DISTINCT phone) AS phones, sum(up_flow + down_flow) AS flow,
           min(line_id) FILTER (line IS NOT NULL AND up_flow + down_flow IS NULL) AS bad
    FROM parsed GROUP BY file_path
)
SELECT file_path, if(bad IS NULL, 'committed', 'failed') AS outcome, bad AS first_bad_line_id,
       if(bad IS NULL, phones, NULL) AS phone_count,
       if(bad IS NULL, coalesce(flow, 0), NULL)::BIGINT AS sum_flow
FROM files
"""

RESTATED_DAYS = f"""{WITH_RECORDS}
SELECT log_date, phone, count(*) FILTER (late) AS late_count,
       (sum(sum_flow) FILTER (NOT late))::BIGINT AS old_sum_flow,
       sum(sum_flow)::BIGINT AS new_sum_flow
FROM (SELECT *, {to_utc("modified_at")}::DATE - log_date > 1 AS late FROM records)
GROUP BY log_date, phone HAVING bool_or(late)
"""

REDELIVERED_FILES = """
SELECT file_path,
       first(file_path) OVER (PARTITION BY lines ORDER BY landed, file_path) AS original_path,
       len(lines) AS line_count
FROM (
    SELECT file_path, min(modified_at) AS landed, list(line ORDER BY line) AS lines
    FROM flow_log WHERE line IS NOT NULL GROUP BY file_path
)
QUALIFY file_path <> original_path
"""

DEDUPLICATED_TOTALS = f"""{WITH_RECORDS}
SELECT phone, {_FLOW_SUMS}, sum(repeats)::BIGINT AS repeat_count,
       sum(repeats * sum_flow)::BIGINT AS repeat_flow
FROM (SELECT line, {_FLOW_COLUMNS}, count(*) - 1 AS repeats FROM records GROUP BY ALL)
GROUP BY phone
"""

PREFIX_ROLLUP = f"""{WITH_RECORDS}
SELECT grain, group_name, count(DISTINCT phone) AS phone_count, count(*) AS record_count, {_FLOW_SUMS}
FROM (
    SELECT unnest(['prefix', 'bucket', 'all']) AS grain,
           unnest([left(phone, 3), bucket::VARCHAR, '']) AS group_name, {_FLOW_COLUMNS}
    FROM records
)
GROUP BY grain, group_name
"""

TOP_PHONES_PER_DAY = f"""{WITH_RECORDS}, {_DAILY_TOTALS_CTE}
SELECT log_date, bucket,
       (row_number() OVER (PARTITION BY log_date, bucket
            ORDER BY day_flow DESC, phone))::INT AS pos,
       phone, day_flow AS sum_flow
FROM days QUALIFY pos <= 10
"""

TOP_RECORDS_PER_PHONE = f"""{WITH_RECORDS}
SELECT phone, (row_number() OVER (PARTITION BY phone ORDER BY sum_flow DESC, line_id))::INT AS pos,
       line_id, sum_flow, (sum(sum_flow) OVER (PARTITION BY phone))::BIGINT AS phone_flow
FROM records QUALIFY pos <= 3
"""

RUNNING_TOTALS = f"""{WITH_RECORDS}, {_DAILY_TOTALS_CTE}
SELECT phone, log_date, day_flow,
       (sum(day_flow) OVER (PARTITION BY phone ORDER BY log_date
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))::BIGINT AS week_flow,
       (sum(day_flow) OVER (PARTITION BY phone, date_trunc('month', log_date)
            ORDER BY log_date))::BIGINT AS month_flow
FROM days
"""

ANOMALOUS_DAYS = f"""{WITH_RECORDS}, {_DAILY_TOTALS_CTE}, usual AS (
    SELECT phone, list(day_flow ORDER BY day_flow)[(count(*) + 1) // 2] AS median_flow,
           count(*)::INT AS active_days
    FROM days GROUP BY phone
)
SELECT phone, log_date, day_flow, median_flow, active_days FROM days JOIN usual USING (phone)
WHERE active_days >= 7 AND median_flow > 0 AND day_flow > 10 * median_flow::HUGEINT
"""

DOMAIN_TOTALS = f"""{WITH_RECORDS}
SELECT if(len(f) >= 7, {ascii_lower("f[4]")}, '') AS domain, count(*) AS record_count,
       count(DISTINCT phone) AS phone_count, count(*) FILTER (f[-1] <> '200') AS failed_count,
       {_FLOW_SUMS}
FROM records GROUP BY domain
"""

TARGET_SHARES = f"""{WITH_RECORDS}
SELECT phone, sum(if(contains(line, '{TARGET_SITE}'), sum_flow, 0))::BIGINT AS target_flow,
       sum(sum_flow)::BIGINT - target_flow AS other_flow,
       target_flow / nullif(sum(sum_flow), 0) AS target_share
FROM records GROUP BY phone
"""

QUOTA_ALERTS = f"""{WITH_RECORDS}, running AS (
    SELECT phone, date_trunc('month', log_date)::DATE AS month_start, line_id,
           {to_utc("modified_at")} AS alerted_at,
           (sum(sum_flow) OVER (PARTITION BY phone, date_trunc('month', log_date)
                ORDER BY modified_at, line_id))::BIGINT AS running_flow
    FROM records
)
SELECT * FROM running WHERE running_flow >= 52428800
QUALIFY row_number() OVER (PARTITION BY phone, month_start ORDER BY alerted_at, line_id) = 1
"""

ADDRESS_GROUPS = f"""{WITH_RECORDS}, seen AS MATERIALIZED (
    SELECT DISTINCT phone, f[3] AS address FROM records
    WHERE len(f) >= 6 AND phone <> '' AND f[3] <> ''
), least_reached(phone, group_phone) USING KEY (phone) AS (
    SELECT DISTINCT phone, phone FROM records
    UNION ALL
    SELECT far.phone, min(changed.group_phone)
    FROM least_reached changed
    JOIN seen near USING (phone)
    JOIN seen far ON far.address = near.address
    JOIN recurring.least_reached known ON known.phone = far.phone
    WHERE changed.group_phone < known.group_phone
    GROUP BY far.phone
)
SELECT phone, group_phone, count(*) OVER (PARTITION BY group_phone) AS group_size,
       (sum(flow) OVER (PARTITION BY group_phone))::BIGINT AS group_flow
FROM least_reached
JOIN (SELECT phone, sum(sum_flow) AS flow FROM records GROUP BY phone) USING (phone)
"""
