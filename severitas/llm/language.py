"""Language identification by a convolutional network over bytes.

A text is cut into windows of a fixed length. Filters of several widths slide
over a window's bytes, each keeps its strongest response, and a softmax layer
turns these into probabilities, which are averaged over the whole text. The
network is trained in numpy on windows of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from severitas.llm.rows import carried, table

WINDOW = 256  # bytes
WIDTHS = (2, 4)  # even, as two bytes are looked up at once
FILTERS = 16  # of each width
SAMPLE = 600  # labelled windows of each language that the network learns from, at most
LEAST_SCORE = 0.5  # of a document that the corpus keeps
UNKNOWN = "und"


def windows(text: bytes) -> np.ndarray:
    """All bytes of a text in rows of WINDOW; zeros fill the last row."""
    rows = np.zeros((max(1, -(-len(text) // WINDOW)), WINDOW), np.uint8)
    rows.reshape(-1)[: len(text)] = np.frombuffer(text, np.uint8)
    return rows


@dataclass
class Network:
    """``filters[w]``: response of each filter to each byte value at each of w places."""

    languages: list[str]
    filters: dict[int, np.ndarray]  # width -> (place, byte, filter)
    weights: np.ndarray
    bias: np.ndarray

    def pair_tables(self) -> dict[int, list[np.ndarray]]:
        """Responses to two neighbouring bytes, for half the look-ups."""
        return {
            w: [(f[i][:, None] + f[i + 1][None]).reshape(1 << 16, FILTERS) for i in range(0, w, 2)]
            for w, f in self.filters.items()
        }

    def probabilities(self, rows: np.ndarray, tables: dict[int, list[np.ndarray]]) -> np.ndarray:
        pairs = rows[:, :-1].astype(np.intp) * 256 + rows[:, 1:]
        strongest = []
        for width, parts in tables.items():
            places = WINDOW - width + 1
            response = parts[0].take(pairs[:, :places], axis=0)
            for i, part in enumerate(parts[1:], 1):
                response += part.take(pairs[:, 2 * i : 2 * i + places], axis=0)
            strongest.append(response.max(axis=1))
        return softmax(np.concatenate(strongest, axis=1) @ self.weights + self.bias)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def train(texts: list[bytes], labels: list[str], epochs: int = 12, batch: int = 32, seed: int = 7) -> Network:
    """Fit a network to texts of at most WINDOW bytes by gradient descent (Adam).

    Each text is also shown cut short, so that short texts are learned too.
    """
    languages = sorted(set(labels))
    draw = np.random.default_rng(seed)
    rows = np.concatenate([windows(t[:WINDOW]) for t in texts])
    target = np.array([languages.index(label) for label in labels])
    shape = {w: (w, 256, FILTERS) for w in WIDTHS}
    values = [draw.normal(0, 0.1, shape[w]).astype(np.float32) for w in WIDTHS]
    values += [draw.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)]
    values += [np.zeros(len(languages), np.float32)]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step, chosen = 0, np.arange(FILTERS)
    for _ in range(epochs):
        shown = rows.copy()
        short = draw.random(len(rows)) < 0.4
        shown[short[:, None] & (np.arange(WINDOW) >= draw.integers(12, WINDOW, len(rows))[:, None])] = 0
        for some in np.array_split(draw.permutation(len(rows)), max(1, len(rows) // batch)):
            x, y, strongest, where = shown[some], target[some], [], []
            for width, f in zip(WIDTHS, values):
                places = WINDOW - width + 1
                response = sum(f[i][x[:, i : i + places]] for i in range(width))
                where.append(response.argmax(axis=1))
                strongest.append(response.max(axis=1))
            features = np.concatenate(strongest, axis=1)
            error = softmax(features @ values[-2] + values[-1])
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = error @ values[-2].T
            slopes = []
            for k, width in enumerate(WIDTHS):
                slope = np.zeros(shape[width], np.float32)
                for i in range(width):
                    seen = np.take_along_axis(x, where[k] + i, axis=1)
                    np.add.at(slope[i], (seen, chosen), back[:, k * FILTERS : (k + 1) * FILTERS])
                slopes.append(slope)
            slopes += [features.T @ error, error.sum(axis=0)]
            step += 1
            for v, m, s, g in zip(values, mean, square, slopes):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return Network(languages, dict(zip(WIDTHS, values)), values[-2], values[-1])


def fit(labelled: DataFrame, text_column: str, label_column: str, id_column: str, sample: int = SAMPLE) -> Network | None:
    """Train on about ``sample`` windows of each label, or on all where there are fewer.

    Rows are drawn by a hash of id and text, and from each a window at a place
    that the hash picks. Repeated rows count once. None without labelled text.
    """
    text, label = F.col(f"`{text_column}`"), F.col(f"`{label_column}`")
    rows = labelled.filter(label.isNotNull() & (F.length(text) > 0))
    counts = {r["label"]: r["count"] for r in rows.groupBy(label.alias("label")).count().collect()}
    if not counts:
        return None
    key = F.xxhash64(f"`{id_column}`", text)
    draw = F.shiftrightunsigned(key, 11) / F.lit(2.0**53)  # from 0 to 1
    share = F.create_map(*[x for k, n in counts.items() for x in (F.lit(k), F.lit(sample / n))])
    start = 1 + F.pmod(key, F.greatest(F.length(text) - WINDOW + 1, F.lit(1))).cast("int")
    drawn = (
        rows.filter(draw < share[label])
        .select(draw.alias("draw"), F.substring(text, start, F.lit(WINDOW)).alias("text"), label.alias("label"))
        .distinct()
        .collect()
    )
    drawn.sort()  # the same network whatever order the rows come in
    return train([r["text"].encode() for r in drawn], [r["label"] for r in drawn])


def identify(docs: DataFrame, network: Network | None, text_column: str = "text") -> DataFrame:
    """``row``, ``language`` and ``score``, its mean probability over the whole text.

    Null texts and texts without a letter are UNKNOWN with score 0, like all
    texts without a network.
    """
    has_letters = F.col("text").rlike(r"\p{L}")
    if network is None:
        return carried(docs, text_column).select("row", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))

    @F.arrow_udf("struct<language:string,score:double>")
    def guess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = network.pair_tables()
        for texts in batches:
            sums = np.zeros((len(texts), len(network.languages)))
            for block, owner in blocks(texts):
                np.add.at(sums, owner, network.probabilities(block, tables))
            means = sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)
            best = means.argmax(axis=1)
            yield pa.StructArray.from_arrays(
                [pa.array([network.languages[b] for b in best], pa.string()), pa.array(means.max(axis=1))],
                ["language", "score"],
            )

    found = carried(docs, text_column).select(
        "row", has_letters.alias("letters"), guess(F.col("text").cast("binary")).alias("guess")
    )
    return found.select(
        "row",
        F.when(F.col("letters"), F.col("guess.language")).otherwise(UNKNOWN).alias("language"),
        F.when(F.col("letters"), F.col("guess.score")).otherwise(0.0).alias("score"),
    )


def blocks(texts: pa.Array, size: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of all texts in blocks of at most ``size``, with the place of the text of each."""
    waiting, owners, count = [], [], 0
    for i, text in enumerate(texts):
        rows = windows(text.as_py())
        for at in range(0, len(rows), size):
            part = rows[at : at + size]
            if count + len(part) > size:
                yield np.concatenate(waiting), np.repeat(owners, list(map(len, waiting)))
                waiting, owners, count = [], [], 0
            waiting.append(part)
            owners.append(i)
            count += len(part)
    if waiting:
        yield np.concatenate(waiting), np.repeat(owners, list(map(len, waiting)))


def held_out(id_column: str = "doc_id") -> Column:
    """A third of the ids, set aside to measure accuracy."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % 3 == 1


def fit_on_documents(spark: SparkSession, tables_dir: str) -> Network | None:
    labelled = table(spark, tables_dir, "documents", "doc_id", "text", "lang").filter(~held_out())
    return fit(labelled, "text", "lang", "doc_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; rows held out of training are marked."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text")
    found = identify(docs, fit_on_documents(spark, tables_dir)).select("row.doc_id", "language", "score")
    return found.select("doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents whose language can be told: one language is likelier than all others together."""
    found = identify(docs, fit_on_documents(spark, tables_dir))
    return found.filter((F.col("language") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select("row.*")
