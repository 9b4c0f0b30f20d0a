"""DuckDB reference queries defining the expected results of the order plans."""

from linemill.plans.common_sql import FILE_NAME, TAB, fields, try_cast_integer, to_utc

_LATEST_NAME_EXPR = "last(pname ORDER BY file_path, line_id)"

_WITH_RECORDS = rf"""
WITH lines AS (
    SELECT *, {fields("line", TAB)} AS f, {try_cast_integer("f[3]", "INT")} AS number,
           {FILE_NAME} AS file_name,
           if(regexp_replace(file_name, '\.[^.]*$', '') = 'order', 'order', 'pd') AS flag
    FROM (
        SELECT 'order_lines' AS source_table, * FROM order_lines UNION ALL
        SELECT 'product_lines', * FROM product_lines UNION ALL
        SELECT 'product_feeds', * FROM product_feeds
    )
), text_orders AS (
    SELECT line_id, modified_at, f[1] AS id, f[2] AS pid, f[3] AS amount_text, number AS amount
    FROM lines WHERE source_table = 'order_lines' AND len(f) >= 3
), orders AS (
    SELECT * FROM text_orders WHERE amount IS NOT NULL
), products AS (
    SELECT source_table, file_path, line_id, modified_at, f[1] AS pid, f[2] AS pname
    FROM lines WHERE source_table <> 'order_lines' AND len(f) >= 2
), all_names AS (
    SELECT pid, {_LATEST_NAME_EXPR} AS pname FROM products GROUP BY pid
), file_names AS (
    SELECT pid, {_LATEST_NAME_EXPR} AS pname FROM products
    WHERE source_table = 'product_lines' GROUP BY pid
), tagged AS (
    SELECT file_path, line_id, file_name, flag,
           f[1] AS id, f[2] AS pid, number AS amount, '' AS pname
    FROM lines WHERE flag = 'order' AND number IS NOT NULL
    UNION ALL
    SELECT file_path, line_id, file_name, flag, '', f[1], 0, f[2]
    FROM lines WHERE flag = 'pd' AND len(f) >= 2
)"""

LATEST_PRODUCT_NAMES = f"{_WITH_RECORDS} SELECT pid, pname FROM all_names"

ENRICHED_ORDERS = f"""{_WITH_RECORDS}
SELECT id, pname, amount FROM orders LEFT JOIN all_names USING (pid)
"""

ENRICHED_FOLDER_ORDERS = f"""{_WITH_RECORDS}
SELECT id, names.pname, amount FROM tagged
LEFT JOIN (SELECT pid, {_LATEST_NAME_EXPR} AS pname FROM tagged WHERE flag = 'pd' GROUP BY pid) names
    USING (pid)
WHERE flag = 'order'
"""

LOOKUP_JOIN_ORDERS = f"""{_WITH_RECORDS}
SELECT id, pname, amount_text AS amount FROM text_orders LEFT JOIN file_names USING (pid)
"""

LOOKUP_JOIN_ORDER_LINES = f"""
SELECT concat_ws({TAB}, id, coalesce(pname, 'null'), amount) AS line FROM ({LOOKUP_JOIN_ORDERS})
"""

LOOKUP_JOIN_VALIDATED_ORDERS = f"""{_WITH_RECORDS}
SELECT line_id, id, pname, amount FROM orders LEFT JOIN file_names USING (pid)
"""

TAGGED_LINES = (
    f"{_WITH_RECORDS} SELECT file_name, flag, line FROM lines WHERE line IS NOT NULL"
)

TAGGED_FOLDER_RECORDS = (
    f"{_WITH_RECORDS} SELECT * EXCLUDE (file_path, line_id) FROM tagged"
)

TAGGED_RECORDS = f"""{_WITH_RECORDS}
SELECT 'order' AS flag, id, pid, amount, '' AS pname FROM orders
UNION ALL SELECT 'pd', '', pid, 0, pname FROM products
"""

REJECTED_LINES = f"""{_WITH_RECORDS}
SELECT source_table, line_id, file_path,
       CASE WHEN line IS NULL THEN 'null_line' WHEN line = '' THEN 'empty_line'
            WHEN len(f) < if(source_table = 'order_lines', 3, 2) THEN 'too_few_fields'
            WHEN source_table = 'order_lines' AND number IS NULL THEN 'bad_amount' END AS reason,
       line
FROM lines WHERE reason IS NOT NULL
"""

CATALOG_CHANGES = f"""{_WITH_RECORDS}
SELECT pid, final.pname, file_path,
       CASE WHEN file_names.pname IS NULL THEN 'inserted'
            WHEN file_names.pname <> final.pname THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM (
    SELECT pid, {_LATEST_NAME_EXPR} AS pname, max(file_path) AS file_path FROM products GROUP BY pid
) final
LEFT JOIN file_names USING (pid)
"""

PRODUCT_RANKING = f"""{_WITH_RECORDS}
SELECT pid, pname, count(*) AS line_count, count(DISTINCT id) AS order_count,
       sum(amount)::BIGINT AS total_amount,
       row_number() OVER (ORDER BY sum(amount) DESC, pid) AS pos
FROM orders LEFT JOIN all_names USING (pid) GROUP BY pid, pname
"""

ORDER_SUMMARIES = f"""{_WITH_RECORDS}
SELECT id, count(*) AS line_count, sum(amount)::BIGINT AS total_amount,
       count(*) - count(pname) AS unmatched_count, list_sort(list_distinct(list(pname))) AS pnames
FROM orders LEFT JOIN all_names USING (pid) GROUP BY id
"""

COVERAGE_PROBLEMS = f"""{_WITH_RECORDS}
SELECT pid, 'no_product' AS problem, count(*) AS line_count,
       (SELECT min(p.pid) FROM all_names p
        WHERE ltrim(replace(p.pid, ' ', ''), '0') = ltrim(replace(o.pid, ' ', ''), '0')) AS near_pid
FROM orders o ANTI JOIN all_names USING (pid) GROUP BY pid
UNION ALL
SELECT pid, 'never_ordered', count(*), NULL FROM products ANTI JOIN orders USING (pid) GROUP BY pid
"""

JOIN_MODE_DIFFERENCES = f"""{_WITH_RECORDS}
SELECT line_id,
       CASE WHEN amount IS NULL THEN 'bad_amount'
            WHEN file_names.pname IS DISTINCT FROM all_names.pname THEN 'name'
            WHEN amount::VARCHAR <> amount_text THEN 'amount_text' END AS difference,
       file_names.pname AS lookup_pname, all_names.pname AS folder_pname, amount_text
FROM text_orders LEFT JOIN file_names USING (pid) LEFT JOIN all_names USING (pid)
WHERE difference IS NOT NULL
"""

NAME_HISTORY = f"""{_WITH_RECORDS}, marked AS (
    SELECT *, pname IS DISTINCT FROM
              lag(pname) OVER (PARTITION BY pid ORDER BY file_path, line_id) AS is_new
    FROM products
), numbered AS (
    SELECT *,
           (count_if(is_new) OVER (PARTITION BY pid ORDER BY file_path, line_id))::INT AS version_no
    FROM marked
)
SELECT pid, version_no, pname, count(*) AS line_count, min(file_path) AS from_file,
       lead(min(file_path)) OVER (PARTITION BY pid ORDER BY version_no) AS until_file
FROM numbered GROUP BY pid, version_no, pname
"""

NAMES_AT_ARRIVAL = f"""{_WITH_RECORDS}
SELECT line_id, pid,
       (SELECT {_LATEST_NAME_EXPR} FROM products p
        WHERE p.pid = o.pid AND p.modified_at <= o.modified_at) AS pname_then,
       pname AS pname_now
FROM orders o LEFT JOIN all_names USING (pid)
"""

RELEASED_ORDERS = f"""{_WITH_RECORDS}, timed AS (
    SELECT line_id, pid, if(landed IS NULL, NULL, greatest(modified_at, landed)) AS released
    FROM orders
    LEFT JOIN (SELECT pid, min(modified_at) AS landed FROM products GROUP BY pid) USING (pid)
)
SELECT line_id, pid,
       (SELECT {_LATEST_NAME_EXPR} FROM products p
        WHERE p.pid = timed.pid AND p.modified_at <= released) AS pname,
       {to_utc("released")} AS released_at
FROM timed
"""

FREQUENT_ITEMSETS = f"""{_WITH_RECORDS}, items AS MATERIALIZED (
    SELECT DISTINCT id, pid FROM orders WHERE id <> '' AND pid <> ''
), total AS (
    SELECT count(DISTINCT id) AS baskets FROM items
), held AS (
    WITH RECURSIVE grown(id, members) AS (
        SELECT DISTINCT id, []::VARCHAR[] FROM items
        UNION ALL
        SELECT id, list_append(members, pid) AS larger FROM grown JOIN items USING (id)
        WHERE len(members) < 4 AND (len(members) = 0 OR pid > members[-1])
        QUALIFY 1000 * count(*) OVER (PARTITION BY larger)
                >= greatest(5000, (SELECT baskets FROM total))
    )
    SELECT members FROM grown WHERE len(members) > 1
)
SELECT array_to_string(members, {TAB}) AS pids, len(members)::INT AS set_size,
       count(*) AS basket_count, count(*) / (SELECT baskets FROM total) AS support
FROM held GROUP BY members
"""
