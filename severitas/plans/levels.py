"""Rare-level folding: counts, running shares, the level dictionary and its use.

The folding rules come from the ``level_rules`` table (column, running-share
threshold, catch-all level). It holds at most one rule per record column, so it
is read to the driver and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from severitas.operators import clean, encode, levels
from severitas.plans.sql_parts import COMPLETE_SQL, label_sql
from severitas.schema import ANALYSIS_COLUMNS, DOUBLE_COLUMNS, FEATURE_TABLE_COLUMNS, ID, LABEL, RECORD_COLUMNS
from severitas.session import table_fingerprint
from severitas.sources.dictionary import current_dictionary, replace_dictionary
from severitas.sources.tables import ACCIDENTS, LEVEL_RULES, read_accidents, read_table, table_path

# Columns one-hot encoded by dummy_encode, and the state column whose folded
# levels are cross-tabulated against severity.
ENCODED_COLUMNS = ["state", "timezone"]
STATE = "state"


def fold_rules(spark: SparkSession, tables_dir: str) -> tuple[list[levels.FoldRule], DataFrame]:
    """The folding rules, checked against the record columns, as a list and as a small table."""
    rules = levels.collect_rules(read_table(spark, tables_dir, LEVEL_RULES), RECORD_COLUMNS)
    return rules, levels.rules_table(rules, spark)


def _counts(spark: SparkSession, tables_dir: str, only: list[str] | None = None):
    """Level counts and the rule table, for every rule or only the named columns."""
    rules, table = fold_rules(spark, tables_dir)
    columns = [r.column_name for r in rules if only is None or r.column_name in only]
    if only is not None:
        table = table.filter(F.col("column_name").isin(columns))
    counts = levels.level_counts(read_accidents(spark, tables_dir), columns)
    return counts, table


def fitted_dictionary(
    spark: SparkSession, tables_dir: str, only: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """The fitted dictionary and the rule table (optionally for some columns only)."""
    counts, rules = _counts(spark, tables_dir, only)
    return levels.fit_level_dictionary(counts, rules), rules


def level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per exact non-NULL level of each folding column."""
    counts, _ = _counts(spark, tables_dir)
    return counts


_TEXT_LIST = [c for c in RECORD_COLUMNS if c not in DOUBLE_COLUMNS and c != ID]
_TEXT_COLUMNS = ", ".join([ID] + _TEXT_LIST)


def level_counts_sql(columns_sql: str = "SELECT column_name FROM level_rules") -> str:
    """Counts of every non-NULL level of the text columns named by ``columns_sql``."""
    return (
        "SELECT l.column_name, l.level, count(*) AS n FROM "
        f"(UNPIVOT (SELECT {_TEXT_COLUMNS} FROM accidents) ON COLUMNS(*) INTO NAME column_name VALUE level) l "
        f"JOIN ({columns_sql}) r ON l.column_name = r.column_name GROUP BY l.column_name, l.level"
    )


LEVEL_COUNTS_SQL = level_counts_sql()


def ranked_sql(counts_sql: str) -> str:
    order = "PARTITION BY column_name ORDER BY n DESC, level ASC"
    return (
        "SELECT column_name, level, n, "
        f"CAST(row_number() OVER ({order}) AS INTEGER) AS level_rank, "
        f"CAST(sum(n) OVER ({order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) "
        "/ CAST(sum(n) OVER (PARTITION BY column_name) AS DOUBLE) AS cum_share "
        f"FROM ({counts_sql})"
    )


def dictionary_sql(counts_sql: str, rules_sql: str = "SELECT * FROM level_rules") -> str:
    return (
        "SELECT s.column_name, s.level, s.n, s.level_rank, s.cum_share, "
        "s.cum_share <= r.keep_top AS kept, "
        "s.column_name || '_' || CASE WHEN s.cum_share <= r.keep_top THEN s.level ELSE r.catch_all END AS dummy_name "
        f"FROM ({ranked_sql(counts_sql)}) s JOIN ({rules_sql}) r ON s.column_name = r.column_name"
    )


def level_cumulative_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Levels ranked by count (ties by level) with the running share of rows they cover."""
    counts, _ = _counts(spark, tables_dir)
    return levels.level_cumulative_share(counts)


LEVEL_CUMULATIVE_SHARE_SQL = ranked_sql(LEVEL_COUNTS_SQL)


def select_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Levels kept while their running share stays at or below the column's threshold."""
    counts, rules = _counts(spark, tables_dir)
    return levels.select_levels(levels.level_cumulative_share(counts), rules)


SELECT_LEVELS_SQL = (
    "SELECT column_name, level, n, level_rank, cum_share, kept "
    f"FROM ({dictionary_sql(LEVEL_COUNTS_SQL)})"
)


def fit_level_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The level dictionary of every folding rule over all accident records."""
    dictionary, _ = fitted_dictionary(spark, tables_dir)
    return dictionary


FIT_LEVEL_DICTIONARY_SQL = dictionary_sql(LEVEL_COUNTS_SQL)


def _names_sql(dictionary_sql: str, rules_sql: str = "SELECT * FROM level_rules") -> str:
    return (
        f"WITH d AS ({dictionary_sql}), "
        "f AS (SELECT column_name, CAST(max(CASE WHEN kept THEN 0 ELSE 1 END) AS INTEGER) AS has_dropped "
        "FROM d GROUP BY column_name) "
        "SELECT f.column_name, 0 AS position, f.column_name || '_' || r.catch_all AS dummy_name "
        f"FROM f JOIN ({rules_sql}) r ON f.column_name = r.column_name WHERE f.has_dropped = 1 "
        "UNION ALL SELECT d.column_name, CAST(d.level_rank - 1 + f.has_dropped AS INTEGER) AS position, "
        "d.column_name || '_' || d.level AS dummy_name FROM d JOIN f ON d.column_name = f.column_name WHERE d.kept"
    )


def dummy_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator names per folding column: the catch-all (if any level was dropped), then kept levels."""
    dictionary, rules = fitted_dictionary(spark, tables_dir)
    return levels.dummy_names(dictionary, rules)


DUMMY_NAMES_SQL = _names_sql(FIT_LEVEL_DICTIONARY_SQL)


def _dictionary_key(spark: SparkSession, tables_dir: str) -> list[str]:
    """Name and inputs of a folder's dictionary: it holds for these records and rules only."""
    paths = [table_path(tables_dir, name) for name in (ACCIDENTS, LEVEL_RULES)]
    return ["level_dictionary", *paths, *[table_fingerprint(spark, p) for p in paths]]


def level_dictionary_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the dictionary, make it the current one for later jobs and read it back."""
    dictionary, _ = fitted_dictionary(spark, tables_dir)
    return replace_dictionary(dictionary, *_dictionary_key(spark, tables_dir))


LEVEL_DICTIONARY_STORE_SQL = FIT_LEVEL_DICTIONARY_SQL


def level_dictionary_apply_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table with 0/1 lists of state and time-zone levels for the two fixed level flags.

    The levels are those of the stored dictionary, fitted on all records. It is
    fitted here only if none is stored for the folder's present records and rules.
    """
    stored = current_dictionary(spark, *_dictionary_key(spark, tables_dir))
    if stored is None:
        stored = level_dictionary_store(spark, tables_dir)
    _, rules = fold_rules(spark, tables_dir)
    records = read_accidents(spark, tables_dir)
    features = encode.feature_table(records, also=ENCODED_COLUMNS)
    encoded = levels.level_lists(features, stored, rules, ENCODED_COLUMNS)
    fixed = [c for c in FEATURE_TABLE_COLUMNS if c not in ("is_ca_int", "is_us_pacific_int", LABEL)]
    return encoded.select(*fixed, *[f"{c}_levels" for c in ENCODED_COLUMNS], LABEL)


def collapse_rare_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's level of each folding column, with dropped or unseen levels folded."""
    rules, _ = fold_rules(spark, tables_dir)
    dictionary, table = fitted_dictionary(spark, tables_dir)
    return levels.collapse_rare_levels(
        read_accidents(spark, tables_dir), dictionary, table, [r.column_name for r in rules]
    )


COLLAPSE_RARE_LEVELS_SQL = (
    f"WITH d AS ({FIT_LEVEL_DICTIONARY_SQL}), "
    "long AS (SELECT id, unnest([" + ", ".join(f"'{c}'" for c in _TEXT_LIST) + "]) AS column_name, "
    "unnest([" + ", ".join(_TEXT_LIST) + "]) AS level FROM accidents) "
    "SELECT l.id, l.column_name, l.level, CASE WHEN l.level IS NULL THEN NULL "
    "WHEN d.kept THEN l.level ELSE r.catch_all END AS folded_level "
    "FROM long l JOIN level_rules r ON l.column_name = r.column_name "
    "LEFT JOIN d ON d.column_name = l.column_name AND d.level = l.level"
)


def dummy_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State and time zone one-hot encoded after folding, as (id, dummy_name, value) rows.

    Only the dictionary of the two encoded columns is fitted.
    """
    dictionary, table = fitted_dictionary(spark, tables_dir, only=ENCODED_COLUMNS)
    return levels.dummy_encode(
        read_accidents(spark, tables_dir), dictionary, table, ENCODED_COLUMNS
    )


DUMMY_ENCODE_SQL = (
    f"WITH c AS ({COLLAPSE_RARE_LEVELS_SQL}), n AS ({DUMMY_NAMES_SQL}) "
    "SELECT c.id, n.dummy_name, CASE WHEN c.level IS NULL THEN NULL "
    "ELSE CAST(c.column_name || '_' || c.folded_level = n.dummy_name AS INTEGER) END AS value "
    "FROM c JOIN n ON c.column_name = n.column_name WHERE c.column_name IN ('state', 'timezone')"
)


def severity_by_state_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded state levels of complete, labelled records against the severity label."""
    records = read_accidents(spark, tables_dir)
    dictionary, state_rules = fitted_dictionary(spark, tables_dir, only=[STATE])
    complete = encode.complete_records(records).select(
        ID, STATE, encode.label_column()
    ).filter(F.col(LABEL).isNotNull())
    folded = levels.collapse_rare_levels(complete, dictionary, state_rules, [STATE], keep=(ID, LABEL))
    return folded.groupBy(F.col("folded_level").alias("state_level")).agg(
        F.count_if(F.col(LABEL) == 0).alias("severe_0"),
        F.count_if(F.col(LABEL) == 1).alias("severe_1"),
    )


SEVERITY_BY_STATE_LEVEL_SQL = (
    f"WITH d AS ({FIT_LEVEL_DICTIONARY_SQL}), "
    f"x AS (SELECT state, CAST({label_sql()} AS INTEGER) AS lab FROM accidents WHERE {COMPLETE_SQL}) "
    "SELECT CASE WHEN d.kept THEN x.state ELSE r.catch_all END AS state_level, "
    "count(*) FILTER (WHERE lab = 0) AS severe_0, count(*) FILTER (WHERE lab = 1) AS severe_1 "
    "FROM x JOIN level_rules r ON r.column_name = 'state' "
    "LEFT JOIN d ON d.column_name = 'state' AND d.level = x.state "
    "WHERE x.lab IS NOT NULL GROUP BY 1"
)


def severity_by_folded_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every folding rule: folded levels of complete, labelled records against severity.

    Long rows (column_name, folded_level, severe_0, severe_1), empty cells 0.
    A record whose value is NULL in a folding column is left out of that
    column's counts.
    """
    rules, _ = fold_rules(spark, tables_dir)
    columns = [r.column_name for r in rules]
    records = read_accidents(spark, tables_dir)
    dictionary, table = fitted_dictionary(spark, tables_dir)
    labelled = (
        clean.complete_rows(records, ANALYSIS_COLUMNS)
        .select(ID, *columns, encode.label_column())
        .filter(F.col(LABEL).isNotNull())
    )
    folded = levels.collapse_rare_levels(labelled, dictionary, table, columns, keep=(ID, LABEL))
    return (
        folded.filter(F.col("folded_level").isNotNull())
        .groupBy("column_name", "folded_level")
        .agg(
            F.count_if(F.col(LABEL) == 0).alias("severe_0"),
            F.count_if(F.col(LABEL) == 1).alias("severe_1"),
        )
    )


SEVERITY_BY_FOLDED_LEVEL_SQL = (
    f"WITH d AS ({FIT_LEVEL_DICTIONARY_SQL}), "
    f"x AS (SELECT *, CAST({label_sql()} AS INTEGER) AS lab FROM accidents WHERE {COMPLETE_SQL}), "
    "long AS (SELECT unnest([" + ", ".join(f"'{c}'" for c in _TEXT_LIST) + "]) AS column_name, "
    "unnest([" + ", ".join(_TEXT_LIST) + "]) AS level, lab FROM x WHERE lab IS NOT NULL) "
    "SELECT l.column_name, CASE WHEN d.kept THEN l.level ELSE r.catch_all END AS folded_level, "
    "count(*) FILTER (WHERE l.lab = 0) AS severe_0, count(*) FILTER (WHERE l.lab = 1) AS severe_1 "
    "FROM long l JOIN level_rules r ON l.column_name = r.column_name "
    "LEFT JOIN d ON d.column_name = l.column_name AND d.level = l.level "
    "WHERE l.level IS NOT NULL GROUP BY 1, 2"
)
