"""Link reports that are close in both time and place, through cells of a grid.

A cell is so small that everything in it matches, so its reports are linked to
one of them, however many there are. Different cells meet in blocks of many cells:
each is sent to its own block and to the few others that it lies next to, not to
every cell around it. Two cells with one place and time each are compared there.
Only for others that are close enough are their reports compared; what is kept of
them is one link for two cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from severitas.session import checkpointed

EARTH_RADIUS = 6_371_000.0
METRES_A_DEGREE = EARTH_RADIUS * math.pi / 180
# Cells along each side of a block, and in time. Larger blocks have fewer neighbours, but more cells meet in them.
BLOCK = 16


def distance(a: str, b: str) -> Column:
    """Metres along a sphere between the points of two structs with ``lat`` and ``lng``."""
    lat_a, lat_b = F.radians(f"{a}.lat"), F.radians(f"{b}.lat")
    across = F.sin((lat_b - lat_a) / 2)
    along = F.sin(F.radians(F.col(f"{b}.lng") - F.col(f"{a}.lng")) / 2)
    return 2 * EARTH_RADIUS * F.asin(F.least(F.lit(1.0), F.sqrt(across * across + F.cos(lat_a) * F.cos(lat_b) * along * along)))


def _columns(band: Column, side: float) -> Column:
    """How many cells go round the earth in a band of latitude, none wider than ``side`` metres."""
    # The edge of the band that is nearest to the equator is the longest.
    edge = F.greatest(F.lit(0.0), F.least(F.abs(band * side), F.abs((band + 1) * side))) / EARTH_RADIUS
    # Beyond a pole the cosine is negative; no report lies there.
    return F.greatest(F.lit(0), F.ceil(2 * math.pi * EARTH_RADIUS * F.cos(edge) / side)) + 1


def _column(lng: Column, around: Column) -> Column:
    """The cell of a longitude among ``around`` cells; 180 degrees belongs to the last one."""
    return F.least(F.floor((lng + 180) / 360 * around), around - 1)


def _close_cells(cells: DataFrame, side: float, metres: float, seconds: int) -> DataFrame:
    """Pairs ``a``, ``b`` of cells that may hold matching reports; those with one spot each do match."""
    # Matching reports are at most ``metres`` apart, and each as far from the corner of its cell.
    apart = 3 * metres
    around = _columns(F.col("band"), side * BLOCK)
    homes = (
        cells.withColumn("band", F.floor(F.col("cell.band") / BLOCK))
        .select(
            F.struct(
                F.floor(F.col("cell.time") / BLOCK).alias("time"), "band", _column(F.col("corner.lng"), around).alias("column")
            ).alias("block"),
            "cell",
            F.struct("first", "corner", "lasts", "wide").alias("b"),
        )
    )

    # The blocks that a circle around a corner can touch, band by band. Near a pole it touches all of a band.
    lat, angle = F.radians("b.corner.lat"), apart / EARTH_RADIUS
    reach = F.when(F.abs(lat) + 1.01 * angle < math.pi / 2, F.degrees(F.asin(F.sin(F.lit(1.001 * angle)) / F.cos(lat)))).otherwise(180.0)
    steps = math.ceil(metres / side)
    blocks = lambda part, far: F.explode(
        F.array_distinct(F.array(*[F.floor((F.col(f"cell.{part}") + i) / BLOCK) for i in range(-far, far + 1)]))
    )
    column_at = lambda lng: F.floor((lng + 180) / 360 * F.col("around"))
    low, high = column_at(F.col("b.corner.lng") - reach), column_at(F.col("b.corner.lng") + reach)
    columns = F.array_distinct(
        F.transform(F.sequence(low, F.least(high, low + F.col("around") - 1)), lambda c: F.pmod(c, F.col("around")))
    )
    visits = (
        homes.withColumn("time", blocks("time", 1))
        .withColumn("band", blocks("band", steps))
        .withColumn("around", around)
        .withColumn("column", F.explode(columns))
        .select(F.col("block").alias("own"), F.struct("time", "band", "column").alias("block"), F.col("b").alias("a"))
        # Two blocks would find each other; one of them is enough.
        .filter(F.col("own") <= F.col("block"))
        .select("block", (F.col("own") < F.col("block")).alias("guest"), "a")
    )
    later = lambda x, y: F.col(f"{x}.corner.seconds") - F.col(f"{y}.corner.seconds") - F.col(f"{y}.lasts") <= seconds
    wide = F.when(F.col("a.wide"), metres).otherwise(0.0) + F.when(F.col("b.wide"), metres).otherwise(0.0)
    return (
        visits.join(homes.select("block", "b"), "block")
        .filter(F.col("guest") | (F.col("a.first") < F.col("b.first")))
        .filter(later("a", "b") & later("b", "a"))
        .filter(distance("a.corner", "b.corner") <= metres + wide)
        .select("a", "b")
    )


def close_links(reports: DataFrame, metres: float, seconds: int) -> DataFrame:
    """Links ``a``, ``b`` between the nodes of reports at most so far apart in place and time.

    ``reports`` has ``node`` (bigint), ``seconds``, ``lat`` and ``lng`` (degrees).
    Not every pair is linked, but all that match are connected through links.
    """
    side = 0.68 * metres  # the diagonal of a cell is shorter than ``metres``
    placed = reports.withColumn("band", F.floor(F.col("lat") * METRES_A_DEGREE / side)).select(
        F.struct(
            F.floor(F.col("seconds") / seconds).alias("time"), "band", _column(F.col("lng"), _columns(F.col("band"), side)).alias("column")
        ).alias("cell"),
        "seconds", "lat", "lng", "node",
    )
    cells = checkpointed(
        placed.groupBy("cell")
        .agg(
            F.min("node").alias("first"),
            F.count("*").alias("reports"),
            F.struct(*[F.min(c).alias(c) for c in ("seconds", "lat", "lng")]).alias("corner"),
            (F.max("seconds") - F.min("seconds")).alias("lasts"),
            ((F.min("lat") != F.max("lat")) | (F.min("lng") != F.max("lng"))).alias("wide"),
        )
    )
    shared = checkpointed(
        placed.join(cells.filter("reports > 1").select("cell", "first", "corner"), "cell")
        .select("first", "corner", F.struct("seconds", "lat", "lng").alias("spot"), "node")
    )
    within = shared.select(F.col("first").alias("a"), F.col("node").alias("b"))

    pairs = checkpointed(_close_cells(cells, side, metres, seconds))
    several = lambda cell: F.col(f"{cell}.wide") | (F.col(f"{cell}.lasts") > 0)
    unsure = several("a") | several("b")
    sure = pairs.filter(~unsure).select("a.first", "b.first")
    # A corner names its cell; a node may be the first of several. A cell with one report has no rows here: its spot is its corner.
    spots = shared.select("corner", "spot").distinct()
    spots_of = lambda cell: spots.select(F.col("corner").alias(f"{cell}_corner"), F.col("spot").alias(f"{cell}_spot"))
    matches = (F.abs(F.col("near.seconds") - F.col("far.seconds")) <= seconds) & (distance("near", "far") <= metres)
    compared = (
        pairs.filter(unsure)
        .join(spots_of("a"), F.col("a.corner") == F.col("a_corner"), "left")
        .select(F.coalesce("a_spot", "a.corner").alias("near"), "a", "b")
        .filter(distance("near", "b.corner") <= 2 * metres)
        .select("near", F.col("a.first").alias("a"), F.col("b.first").alias("b"), F.col("b.corner").alias("corner"))
        .join(spots_of("b"), F.col("corner") == F.col("b_corner"), "left")
        .withColumn("far", F.coalesce("b_spot", "corner"))
        .filter(matches)
        .select("a", "b")
        .distinct()
    )
    return within.union(sure).union(compared).filter("a != b").distinct()
