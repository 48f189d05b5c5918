"""Properties checked against brute-force Python versions on generated rows."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from severitas.functions.flags import ordinal_label
from severitas.operators import levels, metrics
from severitas.operators.running import running_totals

SETTINGS = settings(
    max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


def label_by_hand(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    return int(t) > 2


severity_text = st.one_of(
    st.none(),
    st.text(alphabet=" +-0123456789.x", max_size=6),
    st.sampled_from(["3", " 3", "4 ", "2", "3.0", "2.5", "x", "", "-7", "+3", "0003", "99999999999999999999999999999999999999999"]),
)


@SETTINGS
@given(st.lists(severity_text, max_size=30))
def test_label_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(ordinal_label("s")).collect()]
    assert got == [label_by_hand(v) for v in values]


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 60), st.integers(0, 9)), max_size=80, unique_by=lambda r: (r[0], r[1])),
    st.integers(1, 9),
)
def test_running_totals_by_hand(spark, rows, parts):
    data = [(g, f"k{k:03d}", n) for g, k, n in rows]
    df = spark.createDataFrame(data, "g string, k string, n bigint").repartition(parts)
    out = running_totals(df, ["g"], [F.col("n").desc(), F.col("k")], "n", blocks=parts)
    got = {(r["g"], r["k"]): (r["running_rank"], r["running_sum"]) for r in out.collect()}
    want = {}
    for g in {r[0] for r in data}:
        run = 0
        for rank, (_, k, n) in enumerate(sorted((r for r in data if r[0] == g), key=lambda r: (-r[2], r[1])), 1):
            run += n
            want[(g, k)] = (rank, run)
    assert got == want


def auc_by_hand(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    won = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return won / (len(pos) * len(neg))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.5, 0.75, 0.9, 1.0]), st.integers(0, 1)), max_size=40))
def test_auc_and_cells_by_hand(spark, pairs):
    df = spark.createDataFrame([(1, s, y) for s, y in pairs], "run_id int, score double, label int")
    row = metrics.evaluate(df, threshold=0.5).first()
    want = auc_by_hand(pairs)
    assert (row["roc_auc"] is None) == (want is None)
    if want is not None:
        assert abs(row["roc_auc"] - want) < 1e-12
    assert row["tp"] == sum(1 for s, y in pairs if s >= 0.5 and y == 1)
    assert row["tp"] + row["fn"] + row["tn"] + row["fp"] == len(pairs) == row["pairs"]


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from(["x", "y"]), st.sampled_from(["a", "b", "c", " a", ""])), max_size=25),
    st.lists(st.tuples(st.sampled_from(["x", "z"]), st.sampled_from(["a", "d", "A"])), max_size=25),
)
def test_merged_counts_equal_counts_of_the_union(spark, left, right):
    def counts(rows):
        df = spark.createDataFrame(rows, "column_name string, level string")
        return df.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))

    merged = {(r[0], r[1]): r[2] for r in levels.merge_level_counts(counts(left), counts(right)).collect()}
    assert merged == dict(Counter(left + right))


def test_command_line_finds_plans():
    import pytest

    from severitas.__main__ import find_plan
    from severitas.plans.pivots import accident_pivot_report

    assert find_plan("accident_pivot_report") is accident_pivot_report
    with pytest.raises(SystemExit):
        find_plan("read_accidents")


def csv_field(value):
    if value is None:
        return ""
    if any(ch in value for ch in ',"') or value == "":
        return '"' + value.replace('"', '""') + '"'
    return value


text_value = st.one_of(
    st.none(),
    st.text(alphabet='ab ,"é-', min_size=1, max_size=12).filter(lambda v: v.strip() != "" or v == " "),
)


@SETTINGS
@given(st.lists(st.tuples(text_value, text_value, st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False))), min_size=1, max_size=15))
def test_csv_round_trip(spark, rows):
    from severitas.schema import DECLARED_NAMES
    from severitas.sources import delivered_csv

    # Made-up records: description and street carry commas, quotes and spaces.
    lines = [",".join(DECLARED_NAMES)]
    for i, (description, street, humidity) in enumerate(rows):
        values = {name: "" for name in DECLARED_NAMES}
        values.update({"ID": f"A-{i}", "Description": csv_field(description), "Street": csv_field(street),
                       "Humidity": "" if humidity is None else repr(humidity)})
        lines.append(",".join(values[n] for n in DECLARED_NAMES))
    df = spark.createDataFrame([("f.csv", n + 1, line) for n, line in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    got = {r["id"]: r for r in delivered_csv.typed_records(df).collect()}
    for i, (description, street, humidity) in enumerate(rows):
        r = got[f"A-{i}"]
        assert r["description"] == description and r["street"] == street
        assert r["humidity"] == humidity
    classified = delivered_csv.classify_lines(df).filter("reason is not null").count()
    assert classified == 0


@SETTINGS
@given(
    st.dictionaries(st.text(alphabet="abcXY ", min_size=1, max_size=3), st.integers(1, 50), min_size=1, max_size=25),
    st.sampled_from([0.1, 0.5, 0.8, 0.93, 0.99, 1.0]),
)
def test_level_cut_laws(spark, counts, keep_top):
    rows = [("c", level, n) for level, n in counts.items()]
    df = spark.createDataFrame(rows, "column_name string, level string, n bigint")
    rules = levels.rules_table([levels.FoldRule("c", keep_top, "OTHER")], spark)
    d = {r["level"]: r for r in levels.fit_level_dictionary(df, rules).collect()}
    order = sorted(counts, key=lambda lv: (-counts[lv], lv.encode("utf-8")))
    total = sum(counts.values())
    running = 0
    for rank, level in enumerate(order, 1):
        running += counts[level]
        assert d[level]["level_rank"] == rank
        assert d[level]["kept"] == (running / total <= keep_top)
    kept_ranks = sorted(r["level_rank"] for r in d.values() if r["kept"])
    assert kept_ranks == list(range(1, len(kept_ranks) + 1))
    names = [r["dummy_name"] for r in levels.dummy_names(spark.createDataFrame(list(d.values())), rules)
             .orderBy("position").collect()]
    dropped = len(kept_ranks) < len(order)
    assert names == (["c_OTHER"] if dropped else []) + [f"c_{lv}" for lv in order[: len(kept_ranks)]]
