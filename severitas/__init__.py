"""Severity analysis of road-accident records on Spark.

The package takes a wide table of accident reports through profiling, cleaning,
indicator encoding, rare-level folding, pivot summaries, a random-forest model
and its evaluation. Every step is a DataFrame transformation or a Spark ML
stage, so the work is planned by Catalyst and runs on the cluster.

Layout:

- ``schema``: the declared record layout and the named column groups.
- ``functions``: column expressions (labels, flags, CSV field handling).
- ``operators``: DataFrame-in, DataFrame-out building blocks.
- ``sources``: readers and writers (tables, delivered CSV, the level dictionary).
- ``plans``: named analyses over a folder of tables, one function per result.
- ``streaming``: the same analyses kept current over a stream of records.
"""

__version__ = "0.1.0"
