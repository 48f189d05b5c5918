"""Categorical levels: counting, ranking by running share, cutting, naming, folding.

A folding rule names a column, a running-share threshold ``keep_top`` and a
catch-all level. The most frequent levels whose running share of rows stays at
or below ``keep_top`` are kept; the rest fold into the catch-all.

Counting is a grouped aggregate with map-side combining, so a level holding a
large share of the rows costs one partial count per task. Ranking uses blocked
running totals, so no column's levels are ever gathered in one task.

A rules table has one row per folded column, so it is bounded by the record's
width and is broadcast. Tables that grow with the data (kept levels, indicator
names) are broadcast only after their size has been counted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from severitas.operators.joins import sized_lookup
from severitas.operators.running import running_totals
from severitas.session import checkpointed

DICTIONARY_COLUMNS = [
    "column_name", "level", "n", "level_rank", "cum_share", "kept", "dummy_name",
]

# Groups of records that a very wide one-hot encoding is spread over.
SPREAD = 200


@dataclass(frozen=True)
class FoldRule:
    column_name: str
    keep_top: float
    catch_all: str


def rules_table(rules: Sequence[FoldRule], spark) -> DataFrame:
    return spark.createDataFrame(
        [(r.column_name, float(r.keep_top), r.catch_all) for r in rules],
        "column_name string, keep_top double, catch_all string",
    )


def collect_rules(rules: DataFrame, allowed_columns: Sequence[str]) -> list[FoldRule]:
    """Read the rule table to the driver; it has at most one row per record column."""
    out = [
        FoldRule(r["column_name"], float(r["keep_top"]), r["catch_all"])
        for r in rules.select("column_name", "keep_top", "catch_all").limit(len(allowed_columns) + 1).collect()
    ]
    if len(out) > len(allowed_columns):
        raise ValueError("more folding rules than record columns")
    unknown = [r.column_name for r in out if r.column_name not in allowed_columns]
    if unknown:
        raise ValueError(f"folding rules name unknown columns: {unknown}")
    return out


def long_levels(records: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per record and column: ``keep`` columns, column_name, level (as text)."""
    typed = records.select(*keep, *[F.col(c).cast("string").alias(c) for c in columns])
    return typed.unpivot(list(keep), list(columns), "column_name", "level")


def column_names(records: DataFrame, columns: Sequence[str | int]) -> list[str]:
    """Columns given all by name, or all by 0-based position in ``records``."""
    if columns and all(isinstance(c, int) for c in columns):
        return [records.columns[c] for c in columns]
    if any(not isinstance(c, str) for c in columns):
        raise ValueError("give columns all by name or all by position")
    return list(columns)


def level_counts(records: DataFrame, columns: Sequence[str | int]) -> DataFrame:
    """(column_name, level, n): rows per exact non-NULL value of each column."""
    return (
        long_levels(records, column_names(records, columns))
        .filter(F.col("level").isNotNull())
        .groupBy("column_name", "level")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def merge_level_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Add two count tables; a level or column on one side only keeps its count."""
    cols = ["column_name", "level", "n"]
    return (
        left.select(*cols)
        .unionByName(right.select(*cols))
        .groupBy("column_name", "level")
        .agg(F.sum("n").alias("n"))
    )


def level_cumulative_share(counts: DataFrame) -> DataFrame:
    """Rank levels per column by count (ties by level, byte order) with running share."""
    ranked = running_totals(
        counts.select("column_name", "level", "n"),
        ["column_name"],
        [F.col("n").desc(), F.col("level").asc()],
        "n",
    )
    return ranked.select(
        "column_name",
        "level",
        "n",
        F.col("running_rank").alias("level_rank"),
        (F.col("running_sum") / F.col("group_total")).alias("cum_share"),
    )


def select_levels(shares: DataFrame, rules: DataFrame) -> DataFrame:
    """Mark a level kept when its running share is at most the column's ``keep_top``."""
    cut = shares.join(F.broadcast(rules.select("column_name", "keep_top")), "column_name")
    return cut.select(
        "column_name", "level", "n", "level_rank", "cum_share",
        (F.col("cum_share") <= F.col("keep_top")).alias("kept"),
    )


def fit_level_dictionary(counts: DataFrame, rules: DataFrame) -> DataFrame:
    """Counts, ranks, running shares, kept flags and indicator names per level."""
    selected = select_levels(level_cumulative_share(counts), rules)
    named = selected.join(F.broadcast(rules.select("column_name", "catch_all")), "column_name")
    return named.select(
        "column_name", "level", "n", "level_rank", "cum_share", "kept",
        F.concat_ws(
            "_", "column_name", F.when(F.col("kept"), F.col("level")).otherwise(F.col("catch_all"))
        ).alias("dummy_name"),
    )


def dummy_names(dictionary: DataFrame, rules: DataFrame) -> DataFrame:
    """(column_name, position, dummy_name): the catch-all first when any level was
    dropped, then one name per kept level in rank order."""
    per_column = dictionary.groupBy("column_name").agg(
        F.max((~F.col("kept")).cast("int")).alias("has_dropped")
    )
    kept = dictionary.filter("kept").join(F.broadcast(per_column), "column_name").select(
        "column_name",
        (F.col("level_rank") - 1 + F.col("has_dropped")).cast("int").alias("position"),
        F.concat_ws("_", "column_name", "level").alias("dummy_name"),
    )
    catch_all = (
        per_column.filter(F.col("has_dropped") == 1)
        .join(F.broadcast(rules.select("column_name", "catch_all")), "column_name")
        .select(
            "column_name",
            F.lit(0).alias("position"),
            F.concat_ws("_", "column_name", "catch_all").alias("dummy_name"),
        )
    )
    return catch_all.unionByName(kept)


def collapse_rare_levels(
    records: DataFrame, dictionary: DataFrame, rules: DataFrame,
    columns: Sequence[str], keep: Sequence[str] = ("id",),
) -> DataFrame:
    """One row per record and column: the level and its folded level.

    A kept level stays; a dropped or unseen level becomes the rule's catch-all;
    NULL stays NULL. The kept-level lookup is broadcast when its size allows.
    """
    kept, _ = sized_lookup(
        dictionary.filter("kept").select("column_name", "level", F.lit(True).alias("_kept"))
    )
    long = long_levels(records, columns, keep)
    folded = long.join(kept, ["column_name", "level"], "left").join(
        F.broadcast(rules.select("column_name", "catch_all")), "column_name"
    )
    return folded.select(
        *keep,
        "column_name",
        "level",
        F.when(F.col("level").isNull(), F.lit(None).cast("string"))
        .when(F.col("_kept"), F.col("level"))
        .otherwise(F.col("catch_all"))
        .alias("folded_level"),
    )


def dummy_encode(
    records: DataFrame, dictionary: DataFrame, rules: DataFrame,
    columns: Sequence[str], keep: Sequence[str] = ("id",), max_broadcast: int = 10_000,
) -> DataFrame:
    """Long one-hot rows (keep..., dummy_name, value) after folding rare levels.

    Every record gets one row per indicator name of each column: 1 for the name
    of its folded level, 0 for the others, NULL for all when its value is NULL.
    A catch-all that equals a kept level is one name with it. Up to
    ``max_broadcast`` names are broadcast; more are repeated for SPREAD groups
    of records, so that a column's records do not meet in one task.
    """
    names, width = sized_lookup(
        dummy_names(dictionary.filter(F.col("column_name").isin(list(columns))), rules)
        .select("column_name", "dummy_name").distinct(),
        max_broadcast,
    )
    folded = collapse_rare_levels(records, dictionary, rules, columns, keep)
    on = ["column_name"]
    if width > max_broadcast:
        on.append("_group")
        names = names.withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        folded = folded.withColumn("_group", F.pmod(F.xxhash64(*keep), F.lit(SPREAD)).cast("int"))
    paired = folded.join(names, on)
    value = F.when(F.col("level").isNull(), F.lit(None).cast("int")).otherwise(
        (F.concat_ws("_", "column_name", "folded_level") == F.col("dummy_name")).cast("int")
    )
    return paired.select(*keep, "dummy_name", value.alias("value"))


def level_lists(
    records: DataFrame, dictionary: DataFrame, rules: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_levels`` per column: 0/1 for each of its indicator names, in position order.

    The entry of the record's folded level is 1; a column without a dictionary
    has an empty list. The kept levels are joined by value, and a column's
    names are counted, so no list of names is broadcast.
    """
    names = dummy_names(dictionary, rules)
    # A catch-all that equals a kept level shares the first of their places.
    places = names.groupBy("column_name", "dummy_name").agg(F.min("position").alias("position"))
    order = Window.partitionBy("column_name").orderBy("position")
    places = checkpointed(places.withColumn("place", F.row_number().over(order)))
    widths = {r["column_name"]: r["n"] for r in places.groupBy("column_name").agg(F.count("*").alias("n")).collect()}
    catch_alls = {
        r["column_name"]: r["place"]
        for r in places.join(rules, "column_name")
        .filter(F.col("dummy_name") == F.concat_ws("_", "column_name", "catch_all")).collect()
    }
    kept = dictionary.filter("kept").select(
        "column_name", "level", F.concat_ws("_", "column_name", "level").alias("dummy_name")
    ).join(places, ["column_name", "dummy_name"])
    out = records
    for c in columns:
        own, _ = sized_lookup(kept.filter(F.col("column_name") == c).select(F.col("level").alias(c), "place"))
        place = F.coalesce("place", F.when(F.col(c).isNotNull(), F.lit(catch_alls.get(c))))
        everywhere = F.sequence(F.lit(1), F.lit(widths[c])) if c in widths else F.array().cast("array<int>")
        flags = F.transform(everywhere, lambda at: F.coalesce((at == F.col("_at")).cast("int"), F.lit(0)))
        out = out.join(own, c, "left").withColumn("_at", place).withColumn(f"{c}_levels", flags).drop("place", "_at")
    return out
