"""Text quality by weak supervision: rules vote, their accuracies are estimated.

Every rule votes good (1), bad (-1) or abstains (0) on a text. No rule decides
alone. Expectation-maximisation over the counts of vote patterns estimates how
often each rule is right and how many texts are good; a text stays when its
posterior probability of being good reaches a threshold.

Only DataFrame functions touch the rows. What reaches the driver is one count
per vote pattern, at most 3 to the number of rules, whatever the input's size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from severitas.llm.rows import carried, split_words, table
from severitas.session import checkpointed

WINDOW = 8  # words in a window that counts as repeated when found twice
# Rules are set so wide that at least this share of the good texts passes each. It holds
# for a rule that no other rule backs: votes alone cannot tell its finds from its mistakes.
GOOD_PASS = 0.995
# Any other rule need only be right on good texts more often than not.
BACKED_PASS = 0.5
# And a rule is only worth having if at least this share of the bad texts fails it.
BAD_FAIL = 0.15
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _joined_hashes(hashes: str, distance: int) -> Column:
    """Hash of each span of twice ``distance`` words from those of its halves."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(F.col(hashes), i + distance)))


def _covered_words(starts: Column) -> Column:
    """Words covered by the windows that begin at the ascending ``starts``."""
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered"))
    return F.aggregate(
        starts,
        nothing,
        lambda seen, start: F.struct(
            (start + WINDOW).alias("end"),
            (seen["covered"] + WINDOW - F.greatest(seen["end"] - start, F.lit(0))).alias("covered"),
        ),
        lambda seen: seen["covered"],
    )


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``row`` and the MEASURES of its text.

    Words stand between spaces, tabs and line ends. ``n_dup_lines`` counts lines
    with a word that equal an earlier line; ``n_repeat_words`` the words inside
    8-word windows found at least twice in the text. Windows are compared by
    64-bit hashes, built by joining those of neighbouring halves.
    """
    split = carried(docs, text_column).select(
        "*",
        split_words(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"),
    )
    counted = split.select(
        "row",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("one"),
    )
    kept = ["row", *MEASURES[:-1]]
    pairs = counted.select(*kept, _joined_hashes("one", 1).alias("two"))
    fours = pairs.select(*kept, _joined_hashes("two", 2).alias("four"))
    # A repeated window of eight repeats its first four words: most texts end here.
    eights = fours.select(
        *kept,
        F.when(
            (F.col("n_words") > WINDOW) & (F.size(F.array_distinct("four")) < F.size("four")),
            F.slice(_joined_hashes("four", 4), 1, F.greatest(F.col("n_words") - WINDOW + 1, F.lit(1))),
        ).alias("eight"),
    )
    ordered = eights.select(
        *kept,
        F.when(
            F.size(F.array_distinct("eight")) < F.size("eight"),
            F.sort_array(F.transform("eight", lambda h, i: F.struct(h.alias("hash"), i.alias("start")))),
        ).alias("windows"),
    )

    def repeated_start(window: Column, i: Column) -> Column:
        before, after = F.get("windows", i - 1)["hash"], F.get("windows", i + 1)["hash"]
        same = before.eqNullSafe(window["hash"]) | after.eqNullSafe(window["hash"])
        return F.when(same, window["start"])

    starts = F.sort_array(F.array_compact(F.transform("windows", repeated_start)))
    return ordered.select(
        "row",
        *[F.col(c).cast("long") for c in MEASURES[:-1]],
        F.coalesce(_covered_words(starts), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _vote(good: Column, bad: Column) -> Column:
    return F.coalesce(F.when(bad, -1).when(good, 1), F.lit(0)).cast("int")


def votes() -> dict[str, Column]:
    """The rules over MEASURES; each is often right, none always."""
    n, lines = F.col("n_words"), F.col("n_lines")
    chars, symbols = F.col("word_chars"), F.col("n_symbols")
    repeats, dups = F.col("n_repeat_words"), F.col("n_dup_lines")
    return {
        "enough_words": _vote(n >= 50, n < 20),
        "word_length": _vote(chars.between(3 * n, 9 * n), (chars < 2 * n) | (chars > 14 * n)),
        "few_symbols": _vote(50 * symbols <= n, 10 * symbols > n),
        "new_lines": _vote(dups == 0, 4 * dups > lines),
        "new_passages": _vote(20 * repeats <= n, 5 * repeats > n),
        "full_lines": _vote(n >= 6 * lines, n < 3 * lines),
    }


@dataclass(frozen=True)
class RuleModel:
    """Share of good texts; per rule, how often its vote is right on good and on bad texts."""

    good: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def weights(self, rule: int) -> tuple[float, float]:
        """Log-odds that a good vote and a bad vote of the rule add."""
        right, wrong = self.on_good[rule], self.on_bad[rule]
        return math.log(right / (1 - wrong)), math.log((1 - right) / wrong)

    def probability(self, pattern: Sequence[int]) -> float:
        odds = math.log(self.good / (1 - self.good))
        for rule, vote in enumerate(pattern):
            if vote:
                odds += self.weights(rule)[0 if vote > 0 else 1]
        return 1 / (1 + math.exp(-odds))


def backed(patterns: Sequence[tuple[Sequence[int], int]], rule: int) -> bool:
    """Whether the rule votes bad more often where another rule does than where none does."""
    voted, bad = [0, 0], [0, 0]
    for pattern, count in patterns:
        if pattern[rule]:
            others = any(vote < 0 for i, vote in enumerate(pattern) if i != rule)
            voted[others] += count
            bad[others] += count * (pattern[rule] < 0)
    return bad[1] * voted[0] > bad[0] * voted[1]


def estimate(patterns: Sequence[tuple[Sequence[int], int]], n_rules: int, rounds: int = 100) -> RuleModel:
    """Fit the model to counted vote patterns by expectation-maximisation.

    How many good texts a rule fails is estimated freely above BACKED_PASS, which
    tells the good class from the bad one, if other rules back it, else above
    GOOD_PASS. Each rule looks for one fault, which
    a good text hardly ever has and a bad text often lacks: estimation starts
    there. Ten made-up texts a class with these values steady rules that rarely
    vote; without texts, the starting values are returned.
    """
    floors = [BACKED_PASS if backed(patterns, rule) else GOOD_PASS for rule in range(n_rules)]
    model = RuleModel(0.8, (0.99,) * n_rules, (0.3,) * n_rules)
    for _ in range(rounds if patterns else 0):
        good_texts, texts = 8.0, 10.0
        # Per rule: good texts it voted on and was right, bad texts likewise.
        good_voted, good_right = [10.0] * n_rules, [9.9] * n_rules
        bad_voted, bad_right = [10.0] * n_rules, [3.0] * n_rules
        for pattern, count in patterns:
            good = model.probability(pattern) * count
            good_texts, texts = good_texts + good, texts + count
            for rule, vote in enumerate(pattern):
                if vote:
                    good_voted[rule] += good
                    bad_voted[rule] += count - good
                    good_right[rule] += good * (vote > 0)
                    bad_right[rule] += (count - good) * (vote < 0)
        on_good = tuple(min(0.999, max(floor, r / v)) for r, v, floor in zip(good_right, good_voted, floors))
        on_bad = tuple(min(0.999, max(BAD_FAIL, r / v)) for r, v in zip(bad_right, bad_voted))
        model = RuleModel(min(0.999, max(0.001, good_texts / texts)), on_good, on_bad)
    return model


def judge(measured: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``quality`` (posterior probability) and ``good`` to measured rows.

    The accuracies are estimated over all rows of ``measured``. A text without
    words gets votes like any other; the rules on length speak against it.
    """
    rules = votes()
    patterns = measured.groupBy(*[v.alias(k) for k, v in rules.items()]).count().collect()
    model = estimate([(tuple(p)[:-1], p["count"]) for p in patterns], len(rules))
    odds = F.lit(math.log(model.good / (1 - model.good)))
    for rule, vote in enumerate(rules.values()):
        for_good, for_bad = model.weights(rule)
        odds = odds + F.when(vote > 0, for_good).when(vote < 0, for_bad).otherwise(0.0)
    posterior = 1 / (1 + F.exp(-odds))
    return measured.select("*", posterior.alias("quality")).select(
        "*", (F.col("quality") >= threshold).alias("good")
    )


def base_failed() -> Column:
    """Too short, or more than 30% of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures, posterior and verdict of every document.

    ``kept`` is false for texts that fail the two hard limits, else the verdict
    of the weighted votes. A null text has no words and fails.
    """
    # Measured once and stored: a few numbers a document, read by estimate and result.
    measured = checkpointed(measure(table(spark, tables_dir, "documents", "doc_id", "text"))
                            .select(F.struct("row.doc_id").alias("row"), *MEASURES))
    return judge(measured).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), (~base_failed() & F.col("good")).alias("kept"), "quality",
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the hard limits and the weighted votes."""
    # Stored once, for the estimate and the decision.
    measured = checkpointed(measure(docs))
    return judge(measured).filter(~base_failed() & F.col("good")).select("row.*")
