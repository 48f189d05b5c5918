"""Secret scan with a ledger of what was scanned before.

Texts are stored in many versions and many copies. Each version is addressed by
its content (SHA-256), and the ledger remembers which rule, in which version,
has seen which content. A scan reads only contents that some rule has not seen,
each once, and joins the findings back to every place that holds the content.

Only DataFrame functions touch the rows. Positions come from splitting a text
at a rule's matches: a match starts after all earlier gaps and matches.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from severitas.llm.rows import carried, table
from severitas.operators.joins import sized_lookup
from severitas.session import checkpointed, output_dir, path_exists

SPAN = "struct<start:bigint,end:bigint>"
LEDGER = "blob string, rules array<string>, findings array<struct<start:bigint,order:int,end:bigint,rule:string>>"
MASK = "[secret]"


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    ``least`` is the fewest characters that capture group ``group`` must have.
    ``hint`` is text that every match contains, looked for before the pattern.
    A change to a rule needs a new ``version``.
    """

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    hint: str | None = None
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# Values assigned to telling names, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=12,
        group=1,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18, hint="AKIA"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# A private key from its BEGIN line to its END line, whatever stands between its lines of
# base64. Prose between two markers is no key: base64 has to stand near both of them.
# Without an END line, the key ends with its last line of base64, which may be shorter.
BASE64_LINE = r"[A-Za-z0-9+/=]{16,}+"
LINE_START = r"""(?:\\[nr]|[\s"'>#*])*+"""
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    rf"(?:(?!-----)[\s\S]){{0,100}}?{BASE64_LINE}(?:(?!-----)[\s\S])*+"
    rf"(?<=[A-Za-z0-9+/=]{{16}}[\s\S]{{0,100}})-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{LINE_START}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:{LINE_START}{BASE64_LINE})++"
    rf"""(?:{LINE_START}[A-Za-z0-9+/=]++(?:(?<==)|(?=[\r\n\\"']|\z)))?+"""
    r")?+"
)
# Published formats of other credentials.
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY, hint="PRIVATE KEY-----", version=3),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", hint=".eyJ"),
)
RULES = BASE_RULES + MORE_RULES


def _spans(text: Column, rule: Rule) -> Column:
    """Leftmost matches of a rule that do not overlap, in code points, end exclusive."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    gaps = F.split(text, rule.pattern, -1)
    before = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        long_enough = F.length(F.regexp_extract(pair["match"], rule.pattern, rule.group)) >= rule.least
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            end.alias("at"), F.when(long_enough, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans")
        )

    # The last gap has no match after it.
    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), lambda p: p["match"].isNotNull())
    found = F.aggregate(pairs, before, add, lambda state: state["spans"])
    possible = text.rlike(rule.pattern)
    if rule.hint:
        possible = text.contains(rule.hint) & possible
    return F.when(possible, found).otherwise(F.array().cast(f"array<{SPAN}>"))


def scan(
    texts: DataFrame,
    text_column: str = "text",
    ledger: DataFrame | None = None,
    rules: Iterable[Rule] = RULES,
) -> tuple[DataFrame, DataFrame]:
    """Findings of every row, and what this scan adds to the ledger.

    The first result has ``row``, ``text`` and ``findings``: an array of
    (start, order, end, kind), ascending, where ``order`` is the rule's place in
    ``rules``; empty for clean rows. A null text counts as empty. Repeated rows
    stay and share their findings.

    The second has ``blob``, ``rules`` (the keys that scanned it) and their
    ``findings``. Append it to a stored ledger and pass that to the next scan,
    which then reads only new contents, and known ones only for new rules.
    """
    rules = list(rules)
    keys = F.array(*[F.lit(r.key) for r in rules])
    addressed = carried(texts, text_column).withColumn("blob", F.sha2("text", 256))
    # Copies shrink to one row in each task before they are sent anywhere.
    contents = addressed.select("blob", "text").dropDuplicates(["blob"])
    if ledger is None:
        unseen = contents.withColumn("rules", keys)
    else:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
        left = F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>")))
        unseen = contents.join(seen, "blob", "left").select("blob", "text", left.alias("rules"))
    found = [
        F.when(
            F.array_contains("rules", rule.key),
            F.transform(
                _spans(F.col("text"), rule),
                lambda span: F.struct(span["start"], F.lit(order).alias("order"), span["end"], F.lit(rule.key).alias("rule")),
            ),
        )
        for order, rule in enumerate(rules)
    ]
    none = F.array().cast("array<struct<start:bigint,order:int,end:bigint,rule:string>>")
    fresh = checkpointed(
        unseen.filter(F.size("rules") > 0).select(
            "blob", "rules", F.concat(*[F.coalesce(f, none) for f in found]).alias("findings")
        )
    )
    known = fresh if ledger is None else fresh.unionByName(ledger)
    current = F.filter("findings", lambda f: F.array_contains(keys, f["rule"]))
    secrets = known.withColumn("findings", current).filter(F.size("findings") > 0)
    if ledger is not None:  # a content may have been scanned for some rules then and for others now
        secrets = secrets.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("findings"))).alias("findings"))
    ordered = F.sort_array(
        F.transform(
            "findings",
            lambda f: F.struct(
                f["start"],
                (F.array_position(keys, f["rule"]) - 1).cast("int").alias("order"),
                f["end"],
                F.substring_index(f["rule"], "@", 1).alias("kind"),
            ),
        )
    )
    lookup, _ = sized_lookup(secrets.select("blob", ordered.alias("findings")))
    clean = F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string>>")
    return (
        addressed.join(lookup, "blob", "left").select("row", "text", F.coalesce("findings", clean).alias("findings")),
        fresh,
    )


def scan_with_ledger(
    texts: DataFrame, ledger_path: str, text_column: str = "text", rules: Iterable[Rule] = RULES
) -> tuple[DataFrame, int]:
    """Findings of every row as in ``scan``, and how many contents had to be read.

    The ledger at ``ledger_path`` is extended by what this scan found. A broken
    write leaves whole rows or none, so the next scan reads only what is missing.
    """
    spark = texts.sparkSession
    ledger = spark.read.schema(LEDGER).parquet(ledger_path) if path_exists(spark, ledger_path) else None
    found, fresh = scan(texts, text_column, ledger, rules)
    scanned = fresh.count()
    if scanned:
        fresh.write.mode("append").parquet(ledger_path)
    return found, scanned


def masked(text: Column, findings: Column, mask: str = MASK) -> Column:
    """``text`` with each stretch of findings that touch or overlap replaced by ``mask``."""
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def add(state: Column, f: Column) -> Column:
        between = F.substring(text, (state["at"] + 1).cast("int"), (f["start"] - state["at"]).cast("int"))
        out = F.when((f["start"] > state["at"]) | (state["at"] == 0), F.concat(state["out"], between, F.lit(mask)))
        return F.struct(F.greatest(state["at"], f["end"]).alias("at"), out.otherwise(state["out"]).alias("out"))

    def rest(state: Column) -> Column:
        return F.concat(state["out"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))

    return F.when(F.size(findings) > 0, F.aggregate(findings, begin, add, rest)).otherwise(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document; clean documents have none.

    ``spans`` lists all findings as kind:start:end; ``base_sha256`` is the digest
    of such a list of the BASE_RULES' findings only. The folder's ledger is kept
    in the shared folder, so a later run reads only texts that are new or have
    changed, and all of them for a new rule.
    """
    found, _ = scan_with_ledger(
        table(spark, tables_dir, "documents", "doc_id", "text"), output_dir(spark, "secret_ledger", tables_dir)
    )

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("findings", lambda f: f["kind"].isin([r.kind for r in BASE_RULES]))
    return found.select(
        "row.doc_id",
        *[count(r.kind) for r in BASE_RULES],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with every secret masked; ``n_chars`` follows the new text."""
    found, _ = scan(docs)
    text = masked(F.col("text"), F.col("findings"))
    changed = F.size("findings") > 0
    columns = {c: F.col("row")[c].alias(c) for c in docs.columns}
    columns["text"] = F.when(changed, text).otherwise(F.col("row.text")).alias("text")
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.length(text)).otherwise(F.col("row.n_chars")).cast("long").alias("n_chars")
    return found.select(*columns.values())
