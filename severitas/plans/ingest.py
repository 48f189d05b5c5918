"""Delivered CSV: typed ingestion, header checks, quarantine and level counts.

The delivered files arrive as the ``accident_lines`` table (file, line number,
text). Every line is parsed on its own, so the work spreads over all tasks
however large a single file is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from severitas.functions.csv import DECIMAL_PATTERN
from severitas.operators import levels
from severitas.plans.levels import dictionary_sql, level_counts_sql
from severitas.schema import DECLARED_NAMES, DOUBLE_NAMES
from severitas.session import output_dir, run_dir, table_fingerprint
from severitas.sources import delivered_csv
from severitas.sources.dictionary import replace_dictionary
from severitas.sources.record_table import add_records
from severitas.sources.tables import ACCIDENT_LINES, ACCIDENTS, read_accidents, read_table, table_path

# The level dictionary built from the delivered sample: state and time zone,
# cut at a 0.93 running share, dropped levels named "<column>_filter_OTHERS".
SAMPLE_FOLD_RULES = [
    levels.FoldRule("state", 0.93, "filter_OTHERS"),
    levels.FoldRule("timezone", 0.93, "filter_OTHERS"),
]
SAMPLE_COLUMNS = [r.column_name for r in SAMPLE_FOLD_RULES]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ACCIDENT_LINES)


def accident_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every record line into the 49 declared columns and write the typed table."""
    out = run_dir(spark, "accident_csv_ingest", table_path(tables_dir, ACCIDENT_LINES))
    delivered_csv.write_records(
        delivered_csv.typed_records(_lines(spark, tables_dir)), out
    )
    return delivered_csv.read_records(spark, out)


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: does the header match the declared names, and how many record lines."""
    return delivered_csv.header_report(_lines(spark, tables_dir))


def csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set malformed record lines aside with the reason; store clean records typed.

    Each line is parsed once and written to one table, whose partitions are the
    clean records and the quarantine; the result is the latter.
    """
    path = run_dir(spark, "csv_quarantine", table_path(tables_dir, ACCIDENT_LINES))
    delivered_csv.write_classified(_lines(spark, tables_dir), path)
    return delivered_csv.quarantined(delivered_csv.read_classified(spark, path).filter("not well_formed"))


def sample_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = delivered_csv.typed_records(_lines(spark, tables_dir))
    return levels.level_counts(records, SAMPLE_COLUMNS)


def level_counts_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State and time-zone level counts straight from the delivered sample files."""
    return sample_level_counts(spark, tables_dir)


def merge_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State and time-zone counts of the typed table plus those of the delivered sample."""
    typed = levels.level_counts(read_accidents(spark, tables_dir), SAMPLE_COLUMNS)
    return levels.merge_level_counts(typed, sample_level_counts(spark, tables_dir))


def level_dictionary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the state and time-zone dictionary on the delivered sample, store it, read it back."""
    rules = levels.rules_table(SAMPLE_FOLD_RULES, spark)
    dictionary = levels.fit_level_dictionary(sample_level_counts(spark, tables_dir), rules)
    return replace_dictionary(dictionary, "sample_level_dictionary", table_path(tables_dir, ACCIDENT_LINES))


def well_formed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name``, ``line_no`` and the typed record of every delivered line that is well formed."""
    return delivered_csv.well_formed_records(_lines(spark, tables_dir))


def accident_table_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the delivered records into the accidents table, where every record stands once.

    The stored table starts from the folder's records. Loading the same files
    again finds all their records there and writes nothing.
    """
    sources = [table_path(tables_dir, name) for name in (ACCIDENTS, ACCIDENT_LINES)]
    path = output_dir(spark, "accident_table", *sources, *[table_fingerprint(spark, s) for s in sources])
    add_records(read_accidents(spark, tables_dir), path)
    add_records(well_formed_lines(spark, tables_dir), path)
    return delivered_csv.read_records(spark, path)


# Reference SQL: fields split by a pattern over ',' || line, unquoted, typed.
_FIELD = r',("(?:[^"]|"")*"|[^,]*)'
_DECIMAL = DECIMAL_PATTERN.removeprefix("^").removesuffix(r"\z")
_UNQUOTE = (
    "NULLIF(CASE WHEN length(x) >= 2 AND x LIKE '\"%\"' "
    "THEN replace(substr(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END, '')"
)
LINE_FIELDS_SQL = (
    "SELECT file_name, line_no, line, len(parts) AS nf, "
    f"list_transform(parts, lambda x: {_UNQUOTE}) AS v FROM ("
    f"SELECT *, regexp_extract_all(',' || text, '{_FIELD}', 1) AS parts FROM ("
    "SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM accident_lines) "
    "WHERE line_no <> 1 AND trim(text) <> '')"
)


def _typed_sql(i: int, name: str) -> str:
    v = f"v[{i + 1}]"
    if name in DOUBLE_NAMES:
        return (
            f"CASE WHEN {v} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
            f"WHEN regexp_full_match({v}, '{_DECIMAL}') THEN TRY_CAST({v} AS DOUBLE) END AS {name.lower()}"
        )
    return f"{v} AS {name.lower()}"


_TYPED = ", ".join(_typed_sql(i, n) for i, n in enumerate(DECLARED_NAMES))
ACCIDENT_CSV_INGEST_SQL = f"SELECT {_TYPED} FROM ({LINE_FIELDS_SQL})"

_BAD_NUMBER = " OR ".join(
    f"(v[{i + 1}] IS NOT NULL AND v[{i + 1}] <> 'NaN' AND NOT regexp_full_match(v[{i + 1}], '{_DECIMAL}'))"
    for i, n in enumerate(DECLARED_NAMES) if n in DOUBLE_NAMES
)
CSV_QUARANTINE_SQL = (
    "SELECT file_name, line_no, CASE WHEN nf <> 49 THEN 'field_count' ELSE 'bad_number' END AS reason, line "
    f"FROM ({LINE_FIELDS_SQL}) WHERE nf <> 49 OR {_BAD_NUMBER}"
)

ACCIDENT_TABLE_UPDATE_SQL = (
    f"SELECT DISTINCT * FROM (SELECT * FROM accidents UNION ALL SELECT {_TYPED} FROM ({LINE_FIELDS_SQL}) "
    f"WHERE nf = 49 AND NOT COALESCE({_BAD_NUMBER}, false))"
)

_HEADER = ",".join(DECLARED_NAMES)
CSV_HEADER_CHECK_SQL = (
    "SELECT file_name, COALESCE(bool_and(CASE WHEN line_no = 1 THEN "
    f"list_transform(regexp_extract_all(',' || regexp_replace(line, '\\r$', ''), '{_FIELD}', 1), lambda x: {_UNQUOTE}) "
    f"= string_split('{_HEADER}', ',') END), false) AS header_matches, "
    "count(*) FILTER (WHERE line_no <> 1 AND trim(regexp_replace(line, '\\r$', '')) <> '') AS record_lines "
    "FROM accident_lines GROUP BY file_name"
)

_SAMPLE_COUNTS = (
    "SELECT column_name, level, count(*) AS n FROM ("
    f"SELECT 'state' AS column_name, state AS level FROM ({ACCIDENT_CSV_INGEST_SQL}) "
    f"UNION ALL SELECT 'timezone', timezone FROM ({ACCIDENT_CSV_INGEST_SQL})) "
    "WHERE level IS NOT NULL GROUP BY column_name, level"
)
LEVEL_COUNTS_FROM_LINES_SQL = _SAMPLE_COUNTS

_SAMPLE_COLUMNS_SQL = "SELECT unnest(['state', 'timezone']) AS column_name"
MERGE_LEVEL_COUNTS_SQL = (
    "SELECT column_name, level, CAST(sum(n) AS BIGINT) AS n FROM ("
    f"SELECT * FROM ({level_counts_sql(_SAMPLE_COLUMNS_SQL)}) "
    f"UNION ALL SELECT * FROM ({_SAMPLE_COUNTS})) GROUP BY column_name, level"
)

LEVEL_DICTIONARY_JOB_SQL = dictionary_sql(
    _SAMPLE_COUNTS,
    "SELECT unnest(['state', 'timezone']) AS column_name, 0.93 AS keep_top, 'filter_OTHERS' AS catch_all",
)

