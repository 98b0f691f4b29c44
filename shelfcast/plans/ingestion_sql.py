"""DuckDB reference queries for the ingestion jobs. CSV fields are parsed with regexes."""

from shelfcast.plans.tables_sql import union_all

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"]*'
_DECIMAL_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
_TYPED_COLUMNS = """f[1] AS x1, f[2]::DOUBLE AS x2, f[3] AS x3, f[4]::DOUBLE AS x4, f[5] AS x5,
f[6]::DOUBLE AS x6, f[7] AS x7, f[8]::INTEGER AS x8, f[9] AS x9, f[10] AS x10, f[11] AS x11"""


def _classify_lines(kind: str, n_fields: int) -> str:
    return rf"""
WITH unquoted AS (
  SELECT *, [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
             FOR field IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)] AS fields
  FROM csv_lines WHERE file_kind = '{kind}'),
parsed AS (
  SELECT *, [if(field IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'),
                NULL, field)
             FOR field IN fields] AS f
  FROM unquoted)
SELECT file_id, line_no, f, CASE
  WHEN line_no = 0 OR line_text = '' THEN 'skipped'
  WHEN NOT regexp_full_match(line_text || ',', '(({_FIELD_PATTERN}),){{{n_fields}}}') THEN 'malformed'
  WHEN list_bool_or([NOT (regexp_full_match(v, '{_DECIMAL_PATTERN}') AND isfinite(try_cast(v AS DOUBLE)))
                     FOR v IN [f[2], f[4], f[6], f[12]]])
       OR NOT regexp_full_match(f[8], ' *[+-]?\d+ *')
       OR (f[8] IS NOT NULL AND try_cast(f[8] AS INTEGER) IS NULL) THEN 'bad_number'
  WHEN file_kind = 'train' AND f[12] IS NULL THEN 'no_label'
  ELSE 'accepted' END AS verdict
FROM parsed"""


_SKIPPED_FILE_LINES = """
SELECT file_id, line_no, NULL, 'skipped' FROM csv_lines WHERE file_kind NOT IN ('train', 'test')"""

INGEST_LABELLED_CSV = f"""
SELECT file_id, line_no, {_TYPED_COLUMNS}, f[12]::DOUBLE AS y
FROM ({_classify_lines("train", 12)}) WHERE verdict = 'accepted'"""

INGEST_UNLABELLED_CSV = f"""
SELECT row_number() OVER (ORDER BY file_id, line_no) - 1 AS row_id, file_id, line_no, {_TYPED_COLUMNS}
FROM ({_classify_lines("test", 11)}) WHERE verdict = 'accepted'"""

CSV_DELIVERY_AUDIT = f"""
SELECT file_id, count(*) AS n_lines, count(*) FILTER (verdict = 'skipped') AS n_skipped,
       count(*) FILTER (verdict = 'malformed') AS n_malformed,
       count(*) FILTER (verdict = 'bad_number') AS n_bad_number,
       count(*) FILTER (verdict = 'no_label') AS n_no_label,
       count(*) FILTER (verdict = 'accepted') AS n_accepted
FROM ({union_all([_classify_lines("train", 12), _classify_lines("test", 11), _SKIPPED_FILE_LINES])}) GROUP BY file_id"""
