"""URL filter: a trie of allow and block rules, the longest fitting rule decides.

Host labels are stored from the right (``org``, ``example``, ``www``), so a rule
for a domain lies on the way to all its subdomains; below each host hang the
path's segments. A url is judged in one walk, however many rules there are. The
trie is built once and broadcast: it is as large as the list of rules, which
the caller holds in memory, and does not grow with the urls.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from severitas.llm.rows import ascii_lower, carried, table


@dataclass(frozen=True)
class Rule:
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def rank(self) -> tuple:
        """Longest first; then the longer host; between equal rules, block."""
        return len(self.text), len(self.host), self.verdict == "block"


def _node() -> dict[str, dict]:
    """Plain data, so that it can be broadcast to executors without this package.

    ``hosts``: nodes by next label to the left; ``segments``: by next path
    segment; ``rules``: what ends here, as (rank, text, verdict), by what the rest
    of the path must start with.
    """
    return {"hosts": {}, "segments": {}, "rules": {}}


def build_trie(rules: Iterable[Rule]) -> dict:
    root = _node()
    for rule in rules:
        node = root
        for label in reversed(rule.host.split(".")):
            node = node["hosts"].setdefault(label, _node())
        *segments, rest = rule.path.split("/")
        for segment in segments:
            node = node["segments"].setdefault(segment, _node())
        entry = (rule.rank, rule.text, rule.verdict)
        node["rules"][rest] = max(entry, node["rules"].get(rest, entry))
    return root


def longest_rule(root: dict, host: str, path: str) -> tuple | None:
    """The longest rule that fits, found in one walk over host labels and segments."""
    fitting, node = [], root
    *segments, last = path.split("/")
    for label in reversed(host.split(".")):
        node = node["hosts"].get(label)
        if node is None:
            break
        below = node
        for segment in segments:
            fitting += [rule for rest, rule in below["rules"].items() if segment.startswith(rest)]
            below = below["segments"].get(segment)
            if below is None:
                break
        else:
            fitting += [rule for rest, rule in below["rules"].items() if last.startswith(rest)]
    return max(fitting, default=None)


def judge(urls: DataFrame, rules: Iterable[Rule], url_column: str = "url", default: str = "allow") -> DataFrame:
    """``row``, ``host``, ``path``, the deciding ``rule`` and the ``verdict``.

    The host ends at the first ``/``, ``?`` or ``#`` after ``://``, the path at
    ``?`` or ``#``. A null url and one without ``://`` have neither, fit no rule
    and get ``default``, like every url without a rule.
    """
    trie = urls.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def decide(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [longest_rule(trie.value, h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        return pa.StructArray.from_arrays(
            [
                pa.array([r[1] if r else None for r in found], pa.string()),
                pa.array([r[2] if r else default for r in found], pa.string()),
            ],
            ["rule", "verdict"],
        )

    parts = carried(urls, url_column).select(
        "row",
        ascii_lower(F.regexp_extract("text", "://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract("text", "://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    return parts.withColumn("decision", decide("host", "path")).select("row", "host", "path", "decision.*")


# Example policy: a blocked top-level domain with an allowed section, and a
# blocked section of an otherwise open site.
RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict under RULES."""
    judged = judge(table(spark, tables_dir, "pages", "page_id", "url"), RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict")
