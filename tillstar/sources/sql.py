"""DuckDB SQL reference implementation for reading archived exports, used by the tests.

It tokenizes the files, so it takes a different approach from the Spark job, which first splits them into records.
"""

from tillstar.tables import EXPORT_COLUMNS

EXPORTS_CTE = rf"""
tokens AS (
    SELECT file_name, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS place
    FROM (SELECT file_name, regexp_extract_all(content || chr(10), '("([^"]|"")*"|[^,\n]*?)(,|\r?\n)') AS pieces
          FROM csv_files)
),
numbered AS (
    SELECT file_name, place, regexp_replace(token, '(,|\r?\n)$', '') AS field,
           count_if(ends_with(token, chr(10))) OVER (PARTITION BY file_name ORDER BY place)
               - ends_with(token, chr(10))::INTEGER AS line
    FROM tokens
),
records AS MATERIALIZED (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line) AS record,
           list(nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END, '')
                ORDER BY place) AS fields
    FROM numbered GROUP BY file_name, line HAVING count(*) > 1 OR max(field) != ''
),
files AS MATERIALIZED (
    SELECT f.file_name, arrived_at,
           coalesce(try_cast(regexp_extract(f.file_name, '\(([0-9]+)\)', 1) AS BIGINT), 0) AS file_id,
           CASE WHEN NOT regexp_matches(f.file_name, '\.[cC][sS][vV]$') THEN 'skipped'
                WHEN fields IS NULL THEN 'empty'
                WHEN fields IS NOT DISTINCT FROM {list(EXPORT_COLUMNS)} THEN 'ok'
                ELSE 'bad_header' END AS status
    FROM csv_files f LEFT JOIN records r ON r.file_name = f.file_name AND record = 1
),
arriving AS (
    SELECT file_name, file_id, fields FROM files JOIN records USING (file_name) WHERE status = 'ok' AND record > 1
),
loaded AS (
    SELECT file_id, {", ".join(f"fields[{index}] AS {name}" for index, name in enumerate(EXPORT_COLUMNS, 1))}
    FROM arriving
)"""
