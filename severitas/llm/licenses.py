"""Licence scan by a positional index of rare words.

Each licence is a template: a notice and the key phrases that must stand in it.
The index posts every template under its rarest words, with their positions. A
file's own rare licence words are looked up there, the rarest first; word
position minus template position gives the place where the template would
begin. Places that all postings of a template agree on are verified against its
key phrases.

How rare a word is comes from document frequencies over the whole table. They
reach the driver as one count per template word, whatever the input's size. The
index is one constant of the plan, which stays as it is however many templates
there are. Only DataFrame functions touch the rows.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from severitas.llm.notices import NOTICES as NOTICE_TEXTS
from severitas.llm.rows import ascii_lower, carried, split_words, table

# Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# How many rare words each template is posted under.
RARE_WORDS = 3

POSTINGS = "array<struct<word:string,position:int,template:int,leads:boolean>>"
TEMPLATES = (
    "array<struct<label:string,posted:int,first:int,"
    "phrases:array<struct<position:int,words:array<string>>>,notice:array<string>>>"
)
PLACES = "array<struct<label:string,word:bigint,agreement:double>>"


def words_of(text: str) -> list[str]:
    return [w for w in re.split(SEPARATORS, text.lower()) if w]


@dataclass(frozen=True)
class Template:
    """A licence notice; the words of ``phrases`` must stand in it as they are."""

    label: str
    notice: str
    phrases: tuple[str, ...]

    def phrase_places(self) -> dict[int, list[str]]:
        """Position in the notice -> words, of each key phrase."""
        notice, phrases = words_of(self.notice), [words_of(p) for p in self.phrases]
        return {next(i for i in range(len(notice)) if notice[i : i + len(p)] == p): p for p in phrases}

    def key_words(self) -> dict[int, str]:
        """Position in the notice -> word, for the words of the key phrases."""
        return {at + i: w for at, phrase in self.phrase_places().items() for i, w in enumerate(phrase)}


# Short phrases that name a licence or reserve rights by themselves.
PHRASES = (
    Template("cc-by", "cc by", ("cc by",)),
    Template("gpl", "general public license", ("general public license",)),
    Template("reserved", "all rights reserved", ("all rights reserved",)),
)
NOTICES = tuple(Template(label, notice, tuple(phrases)) for label, (phrases, notice) in NOTICE_TEXTS.items())


def constant(value: list, schema: str) -> Column:
    """A nested value as one constant, which Spark reads once while planning."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def document_frequencies(worded: DataFrame, templates: Iterable[Template]) -> dict[str, int]:
    """Over all rows, how many hold each word of a key phrase."""
    vocabulary = sorted({w for t in templates for w in t.key_words().values()})
    found = F.array_intersect("words", constant(vocabulary, "array<string>"))
    counts = worded.select(F.explode(found).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in counts}


def build_index(templates: list[Template], frequencies: dict[str, int]) -> tuple[list[dict], list[dict]]:
    """Postings, the rarest words first, and what is verified for each template."""
    postings, checked = [], []
    for number, template in enumerate(templates):
        key_words = template.key_words()
        rarest = sorted(key_words, key=lambda at: (frequencies[key_words[at]], at))[:RARE_WORDS]
        postings += [
            {"word": key_words[at], "position": at, "template": number, "leads": at == rarest[0]} for at in rarest
        ]
        phrases = [{"position": at, "words": p} for at, p in template.phrase_places().items()]
        checked.append(
            {"label": template.label, "posted": len(rarest), "first": min(key_words), "phrases": phrases,
             "notice": words_of(template.notice)}
        )
    return sorted(postings, key=lambda p: (frequencies[p["word"]], p["word"])), checked


def _starts(lead: Column, template: Column) -> Column:
    """Where a template stands in ``words``, found from its rarest word."""
    agreeing = F.filter("postings", lambda p: p["template"] == lead["template"])
    standing = F.filter("hits", lambda at: F.get("words", at) == lead["word"])
    starts = F.filter(
        F.transform(standing, lambda at: at - lead["position"]),
        # What a notice says before its first key phrase may be missing, so it may begin before the file does.
        lambda start: (start + template["first"] >= 0)
        & F.forall(agreeing, lambda p: F.get("words", start + p["position"]).eqNullSafe(p["word"])),
    )
    verified = F.filter(
        starts,
        lambda start: F.forall(
            template["phrases"],
            lambda p: F.slice("words", start + p["position"] + 1, F.size(p["words"])) == p["words"],
        ),
    )
    return F.when(F.size(agreeing) == template["posted"], verified).otherwise(F.array().cast("array<int>"))


def _agreement(notice: Column, start: Column) -> Column:
    """Share of the notice's words that stand where the notice has them."""
    same = F.filter(notice, lambda word, at: F.get("words", start + at) == word)
    return F.size(same) / F.size(notice)


def scan(docs: DataFrame, text_column: str = "text", templates: Iterable[Template] = PHRASES + NOTICES) -> DataFrame:
    """``row``, ``n_words`` and ``places``: label, first key word and agreement of each licence found.

    A-Z are lower-cased; words are runs of digits, letters and all characters
    beyond ASCII. ``word`` counts from 0; places are in no particular order. A
    null or empty text has no words and no places. All places are found,
    however many and however long the text.
    """
    templates = list(templates)
    worded = carried(docs, text_column).select(
        "row", split_words(ascii_lower(F.col("text")), SEPARATORS).alias("words")
    )
    postings, checked = build_index(templates, document_frequencies(worded, templates))
    leading = constant(sorted({p["word"] for p in postings if p["leads"]}), "array<string>")
    posted = constant(list(dict.fromkeys(p["word"] for p in postings)), "array<string>")
    # A template can only stand where its very rarest word does; few files have any of these.
    rare = worded.select(
        "*", F.when(F.arrays_overlap("words", leading), F.array_intersect(posted, "words")).alias("rare")
    )
    looked_up = rare.select(
        "row",
        "words",
        F.filter(constant(postings, POSTINGS), lambda p: F.array_contains("rare", p["word"])).alias("postings"),
        F.when(
            F.col("rare").isNotNull(),
            F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda at: F.array_contains("rare", F.get("words", at))),
        ).alias("hits"),
    )
    index = constant(checked, TEMPLATES)

    def found(lead: Column) -> Column:
        template = F.get(index, lead["template"])
        return F.transform(
            _starts(lead, template),
            lambda start: F.struct(
                template["label"].alias("label"),
                (start + template["first"]).cast("long").alias("word"),
                _agreement(template["notice"], start).alias("agreement"),
            ),
        )

    leads = F.filter("postings", lambda p: p["leads"])
    places = F.when(F.size("hits") > 0, F.flatten(F.transform(leads, found)))
    return looked_up.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.coalesce(places.cast(PLACES), F.array().cast(PLACES)).alias("places"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are of the short
    phrases; ``labels`` has the notices too; ``score`` is the best agreement of
    any licence found with its notice, 0 without one.
    """
    found = scan(table(spark, tables_dir, "documents", "doc_id", "text"))
    base_labels = [t.label for t in PHRASES]
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    base = found.select("*", F.filter("places", lambda p: p["label"].isin(base_labels)).alias("base"))
    starts = F.transform("base", lambda p: p["word"])
    return base.select(
        "row.doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["agreement"])), F.lit(0.0)).alias("score"),
    )
