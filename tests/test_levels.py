"""Level counting, ranking, cutting, naming and folding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from severitas.operators import levels
from severitas.operators.running import running_totals
from severitas.plans import features as feature_plans
from severitas.plans import levels as plans
from tests.oracle import assert_matches_sql

CASES = [
    (plans.level_counts, plans.LEVEL_COUNTS_SQL),
    (plans.level_cumulative_share, plans.LEVEL_CUMULATIVE_SHARE_SQL),
    (plans.select_levels, plans.SELECT_LEVELS_SQL),
    (plans.fit_level_dictionary, plans.FIT_LEVEL_DICTIONARY_SQL),
    (plans.dummy_names, plans.DUMMY_NAMES_SQL),
    (plans.level_dictionary_store, plans.LEVEL_DICTIONARY_STORE_SQL),
    (plans.collapse_rare_levels, plans.COLLAPSE_RARE_LEVELS_SQL),
    (plans.dummy_encode, plans.DUMMY_ENCODE_SQL),
    (plans.severity_by_state_level, plans.SEVERITY_BY_STATE_LEVEL_SQL),
    (plans.severity_by_folded_level, plans.SEVERITY_BY_FOLDED_LEVEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, plan, sql):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(plan(spark, tables), tables, sql)


def _counts(spark, rows):
    return spark.createDataFrame(rows, "column_name string, level string, n bigint")


def test_merge_adds_and_keeps_one_sided_levels(spark):
    a = _counts(spark, [("c", "a", 3), ("c", "b", 1)])
    b = _counts(spark, [("c", "b", 5), ("c", "c", 1), ("d", "x", 2)])
    merged = {(r[0], r[1]): r[2] for r in levels.merge_level_counts(a, b).collect()}
    assert merged == {("c", "a"): 3, ("c", "b"): 6, ("c", "c"): 1, ("d", "x"): 2}
    empty = _counts(spark, [])
    assert sorted(levels.merge_level_counts(a, empty).collect()) == sorted(a.collect())


@pytest.mark.parametrize(
    "keep_top,kept",
    [(0.9, {"b", "a"}), (0.5, set()), (1.0, {"a", "b", "c"})],
)
def test_cut_and_names(spark, keep_top, kept):
    counts = _counts(spark, [("c", "b", 6), ("c", "a", 3), ("c", "c", 1)])
    rules = levels.rules_table([levels.FoldRule("c", keep_top, "OTHER")], spark)
    d = levels.fit_level_dictionary(counts, rules)
    rows = {r["level"]: r for r in d.collect()}
    assert [round(rows[x]["cum_share"], 9) for x in "bac"] == [0.6, 0.9, 1.0]
    assert {k for k, r in rows.items() if r["kept"]} == kept
    names = [r["dummy_name"] for r in levels.dummy_names(d, rules).orderBy("position").collect()]
    expected = ([] if kept == {"a", "b", "c"} else ["c_OTHER"]) + [
        f"c_{x}" for x in "bac" if x in kept
    ]
    assert names == expected


def test_fold_unseen_and_null(spark):
    counts = _counts(spark, [("c", "b", 6), ("c", "a", 3), ("c", "c", 1)])
    rules = levels.rules_table([levels.FoldRule("c", 0.9, "OTHER")], spark)
    d = levels.fit_level_dictionary(counts, rules)
    recs = spark.createDataFrame([("1", "a"), ("2", "c"), ("3", "z"), ("4", None)], "id string, c string")
    out = {r["id"]: r["folded_level"] for r in levels.collapse_rare_levels(recs, d, rules, ["c"]).collect()}
    assert out == {"1": "a", "2": "OTHER", "3": "OTHER", "4": None}
    enc = levels.dummy_encode(recs, d, rules, ["c"]).collect()
    by_id = {}
    for r in enc:
        by_id.setdefault(r["id"], {})[r["dummy_name"]] = r["value"]
    assert by_id["1"] == {"c_OTHER": 0, "c_b": 0, "c_a": 1}
    assert by_id["3"] == {"c_OTHER": 1, "c_b": 0, "c_a": 0}
    assert set(by_id["4"].values()) == {None}


def test_running_totals_match_a_single_window(spark):
    # Many ties and groups of very different sizes, spread over many blocks.
    rows = [("g1", f"l{i:04d}", (i * 7) % 13) for i in range(900)] + [("g2", "only", 5)]
    df = _counts(spark, rows).repartition(7)
    blocked = running_totals(df, ["column_name"], [F.col("n").desc(), F.col("level")], "n", blocks=11)
    got = {(r["column_name"], r["level"]): (r["running_rank"], r["running_sum"], r["group_total"])
           for r in blocked.collect()}
    expect = {}
    for g in ("g1", "g2"):
        mine = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))
        total = sum(r[2] for r in mine)
        run = 0
        for rank, r in enumerate(mine, 1):
            run += r[2]
            expect[(g, r[1])] = (rank, run, total)
    assert got == expect


def test_counts_by_position_equal_counts_by_name(spark):
    recs = spark.createDataFrame([("1", "a", "x"), ("2", "a", None), ("3", "b", "x")], "id string, c string, d string")
    by_name = sorted(levels.level_counts(recs, ["c", "d"]).collect())
    by_position = sorted(levels.level_counts(recs, [1, 2]).collect())
    assert by_name == by_position
    with pytest.raises(ValueError):
        levels.level_counts(recs, ["c", 2])


def test_catch_all_equal_to_a_kept_level_is_one_name(spark):
    counts = _counts(spark, [("c", "OTHER", 6), ("c", "a", 3), ("c", "z", 1)])
    rules = levels.rules_table([levels.FoldRule("c", 0.9, "OTHER")], spark)
    d = levels.fit_level_dictionary(counts, rules)
    recs = spark.createDataFrame([("1", "a"), ("2", "z"), ("3", "OTHER"), ("4", None)], "id string, c string")
    got = sorted(tuple(r) for r in levels.dummy_encode(recs, d, rules, ["c"]).collect() if r["id"] != "4")
    other, a = "c_OTHER", "c_a"
    assert got == [("1", other, 0), ("1", a, 1), ("2", other, 1), ("2", a, 0), ("3", other, 1), ("3", a, 0)]
    lists = levels.level_lists(recs, d, rules, ["c"]).collect()
    assert {r["id"]: r["c_levels"] for r in lists} == {"1": [0, 1], "2": [1, 0], "3": [1, 0], "4": [0, 0]}


def test_very_many_indicators(spark):
    names = [("c", f"l{i:05d}", 2) for i in range(10_050)]
    rules = levels.rules_table([levels.FoldRule("c", 1.0, "OTHER")], spark)
    d = levels.fit_level_dictionary(_counts(spark, names), rules)
    recs = spark.createDataFrame([("1", "l00007"), ("2", "l10049")], "id string, c string")
    rows = levels.dummy_encode(recs, d, rules, ["c"])
    per_id = rows.groupBy("id").agg(F.sum("value"), F.count("dummy_name")).collect()
    assert sorted(map(tuple, per_id)) == [("1", 1, 10_050), ("2", 1, 10_050)]
    assert {tuple(r) for r in rows.filter("value = 1").collect()} == {("1", "c_l00007", 1), ("2", "c_l10049", 1)}


def test_feature_table_with_level_lists(spark, odd):
    features = plans.level_dictionary_apply_features(spark, odd)
    names = {c: 0 for c in ("state", "timezone")}
    for r in plans.dummy_names(spark, odd).select("column_name", "dummy_name").distinct().collect():
        if r["column_name"] in names:
            names[r["column_name"]] += 1
    rows = features.collect()
    assert len(rows) == feature_plans.feature_table(spark, odd).count() > 0
    for r in rows:
        for c, n in names.items():
            assert len(r[f"{c}_levels"]) == n and sum(r[f"{c}_levels"]) == (1 if n else 0)


def test_running_totals_of_several_columns_take_one_pass(spark):
    rows = [(g, i, i % 3, 2 * i % 7) for g in ("a", "b") for i in range(100)] + [(None, 1, 1, 1), ("c", 1, None, 5), ("c", 2, 4, None)]
    df = spark.createDataFrame(rows, "g string, i int, pos bigint, neg bigint")
    order = [F.col("i").desc()]
    both = running_totals(df, ["g"], order, "pos", blocks=5, also=["neg"])
    for column, running, total in [("pos", "running_sum", "group_total"), ("neg", "running_neg", "total_neg")]:
        alone = running_totals(df, ["g"], order, column, blocks=5)
        got = both.select("g", "i", running, "running_rank", total).collect()
        assert sorted(got) == sorted(alone.select("g", "i", "running_sum", "running_rank", "group_total").collect())
    assert both.count() == 202
    assert running_totals(df.limit(0), ["g"], order, "pos", also=["neg"]).count() == 0


def test_running_totals_default_blocks(spark):
    rows = [("g", f"l{i:05d}", i % 5) for i in range(5000)]
    df = _counts(spark, rows).repartition(6)
    out = running_totals(df, ["column_name"], [F.col("n").desc(), F.col("level")], "n")
    last = out.orderBy(F.col("running_rank").desc()).first()
    assert last["running_rank"] == 5000 and last["running_sum"] == sum(r[2] for r in rows)
    ranks = sorted(r[0] for r in out.select("running_rank").collect())
    assert ranks == list(range(1, 5001))


def test_lookup_broadcast_only_when_small(spark):
    from severitas.operators.joins import sized_lookup

    df = spark.createDataFrame([("c", "x" * 100), ("c", "y")], "column_name string, level string")
    small, rows = sized_lookup(df)
    assert rows == 2
    assert "broadcast" in small._jdf.queryExecution().logical().toString().lower()
    big, rows = sized_lookup(df, max_bytes=50)
    assert rows == 2
    assert "broadcast" not in big._jdf.queryExecution().logical().toString().lower()
    joined = spark.createDataFrame([("c", "y", 1)], "column_name string, level string, v int")
    assert joined.join(big, ["column_name", "level"]).count() == 1
