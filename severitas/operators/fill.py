"""Fill missing measures from the latest earlier report of the same place.

Reports are first reduced to one row per place and time, so a place that sends a
large share of all reports counts once for each time. Places are then split by
spans of time, several times as long as a value may be old. Only reports that are
young enough to serve the next span are handed to it too, so few are copied, and no
group ever holds more than that of a place, however long it has been reporting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from severitas.functions.flags import is_missing
from severitas.session import checkpointed

# A span of time lasts so many times as long as a value may be old.
SPAN_AGES = 7


def fill_from_earlier(
    rows: DataFrame, place: str, seconds: str, measures: Sequence[str], max_age: int
) -> DataFrame:
    """``rows`` with missing ``measures`` (NULL or NaN) filled, and how many as ``filled_cells``.

    A value comes from the latest row of the same ``place`` that was delivered
    with one, at most ``max_age`` seconds before the row's own ``seconds``; of
    several values at that time the largest counts. Rows without a place or a
    time neither fill others nor are filled, and present values never change.
    """
    known = rows.filter(F.col(place).isNotNull() & F.col(seconds).isNotNull())
    delivered = {c: F.when(~is_missing(c, True), F.col(c)) for c in measures}
    reports = checkpointed(
        known.groupBy(place, seconds).agg(*[F.max(value).alias(c) for c, value in delivered.items()])
    )
    width = SPAN_AGES * max_age
    span = F.floor(F.col(seconds) / width)
    served_last = F.floor((F.col(seconds) + max_age) / width)
    shared = reports.select("*", F.explode(F.sequence(span, served_last)).alias("_span"))
    up_to_now = Window.partitionBy(place, "_span").orderBy(seconds).rowsBetween(Window.unboundedPreceding, 0)

    def latest(measure: str):
        dated = F.when(F.col(measure).isNotNull(), F.struct(F.col(seconds).alias("at"), F.col(measure).alias("value")))
        found = F.last(dated, ignorenulls=True).over(up_to_now)
        return F.when(F.col(seconds) - found["at"] <= max_age, found["value"]).alias(f"_{measure}")

    latest_values = (
        shared.select(place, seconds, "_span", *[latest(c) for c in measures])
        .filter(F.col("_span") == span)
        .drop("_span")
    )
    # A row may lack any measure, so all rows look up their time; equal times share one report.
    filled = rows.join(latest_values, [place, seconds], "left")
    usable = {c: is_missing(c, True) & F.col(f"_{c}").isNotNull() for c in measures}
    count = sum((usable[c].cast("int") for c in measures), F.lit(0))
    others = [c for c in rows.columns if c not in measures]
    return filled.select(
        *others, *[F.when(usable[c], F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in measures], count.alias("filled_cells")
    )
