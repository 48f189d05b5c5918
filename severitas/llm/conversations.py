"""Repair conversations so that user and assistant take turns.

A sound conversation is an optional system turn, then pairs of a user's and an
assistant's turn. Blank and repeated turns have to go; other turns may be kept,
given to the other speaker or deleted, and missing turns inserted. The cheapest
edits win, and among equally cheap ones those whose letters (D, I, K, R) come
first in the alphabet.

Both wishes fit into one whole number: its high digits are the cost, and every
turn has two low digits, at a place fixed by its position, for the letters of its
edits, with zeros after the last letter. So the smallest sum along the turns is
the answer. Blocks of turns are solved on their own, from every state to every
state, and then joined; a conversation of any length spreads over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from severitas.llm.rows import carried
from severitas.operators.joins import sized_lookup
from severitas.session import checkpointed

BLANKS = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3  # what edits and kept truncated turns cost
LETTERS = " DIKR"  # a letter's digit is its place here; 0 is none
# Binary digits for the two letters of a turn, and for the number of the state before a block.
LETTER_BITS, TURN_BITS, STATE_BITS = 3, 6, 2
# Two to this power is the greatest number of turns in a block.
BLOCK_BITS = 9
# States: nothing yet, then after a system, a user's and an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# Inserts that complete a conversation which ends in each state.
ENDINGS = {START: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}
ROLES = {"u": "user", "a": "assistant"}


def _due(state: int) -> int:
    """The state after the turn that is due, which an insert or a change of role brings."""
    return ASSISTANT if state == USER else USER


def _edits(role: str, fault: str) -> Iterator[tuple[int, int, int, str]]:
    """State before, state after, cost and letters of all that can be done with a turn."""
    for state in STATES:
        yield state, state, DELETE, "D"
        if fault in "bd":
            continue
        for insert in ("", "I"):
            at = _due(state) if insert else state
            cost = len(insert) * INSERT + (fault == "t") * TRUNCATED
            if at in FOLLOWS.get(role, ()):
                yield state, FOLLOWS[role][at], cost, insert + "K"
            yield state, _due(at), cost + REROLE, insert + "R"


def _code(letters: str) -> int:
    first, second = letters.ljust(2)
    return LETTERS.index(first) << LETTER_BITS | LETTERS.index(second)


EDITS = {r + f: [(a, b, cost, _code(x)) for a, b, cost, x in _edits(r, f)] for r in "suax" for f in " bdt"}


def solve_block(roles: str, faults: str) -> list[int | None]:
    """The smallest weight from each state before the block to each state after it, if there is a way.

    ``roles`` has one of s, u, a and x (any other) for each turn, ``faults`` one
    of b (blank), d (duplicate), t (truncated) and a space.
    """
    width, found = TURN_BITS * len(roles), []
    for start in STATES:
        best: list[int | None] = [None] * len(STATES)
        best[start] = 0
        for place, (role, fault) in enumerate(zip(roles, faults), 1):
            after: list[int | None] = [None] * len(STATES)
            for a, b, cost, code in EDITS[role + fault]:
                if best[a] is None:
                    continue
                weight = best[a] + (cost << width) + (code << width - TURN_BITS * place)
                if after[b] is None or weight < after[b]:
                    after[b] = weight
            best = after
        found += best
    return found


def join_blocks(blocks: list[tuple[int, list[int | None]]]) -> tuple[int, list[tuple[int, int]], int]:
    """The least cost, the state before and the letter digits of each block, and the last state.

    ``blocks`` has the number of turns and the weights of each block, in order.
    Between blocks, the letters so far shrink to their rank among the states.
    """
    costs: dict[int, int] = {START: 0}
    ranks, steps = {START: 0}, []
    for turns, weights in blocks:
        width = TURN_BITS * turns
        letters = (1 << width) - 1
        best: dict[int, tuple[int, int]] = {}
        for before, cost in costs.items():
            for after in STATES:
                weight = weights[len(STATES) * before + after]
                if weight is None:
                    continue
                past = (cost + (weight >> width)) << STATE_BITS | ranks[before]
                option = past << width | weight & letters, before
                best[after] = min(best.get(after, option), option)
        place = {state: weight & ((1 << width + STATE_BITS) - 1) for state, (weight, _) in best.items()}
        order = sorted(set(place.values()))
        ranks = {state: order.index(p) for state, p in place.items()}
        costs = {state: weight >> width + STATE_BITS for state, (weight, _) in best.items()}
        steps.append({state: (before, weight & letters) for state, (weight, before) in best.items()})
    total, _, last = min((cost + INSERT * len(ENDINGS[s]), ranks[s], s) for s, cost in costs.items())
    state, path = last, []
    for step in reversed(steps):
        path.append(step[state])
        state = path[-1][0]
    return total, path[::-1], last


def written_out(state: int, digits: int, roles: str) -> tuple[str, str]:
    """A block's letters, and what they mean for each turn in two characters.

    The first is the role inserted before the turn (u, a or a space), the second
    K to keep the turn, D to delete it, or its new role.
    """
    letters, plan = [], []
    for place in range(len(roles) - 1, -1, -1):
        code = digits >> TURN_BITS * place
        pair = [LETTERS[code >> LETTER_BITS & 7], LETTERS[code & 7]]
        role, inserted, done = roles[len(roles) - 1 - place], " ", " "
        for letter in pair:
            if letter in "IR":
                state = _due(state)
            if letter == "I":
                inserted = "a" if state == ASSISTANT else "u"
            elif letter == "R":
                done = "a" if state == ASSISTANT else "u"
            elif letter in "KD":
                done = letter
                state = FOLLOWS[role][state] if letter == "K" else state
        letters += pair
        plan += [inserted, done]
    return "".join(letters).replace(" ", ""), "".join(plan)


def _block_weights(roles: pa.Array, faults: pa.Array) -> pa.Array:
    def packed(roles: str, faults: str) -> list[bytes | None]:
        size = len(roles) + 8  # a byte holds a turn's digits, eight more the cost
        return [None if w is None else w.to_bytes(size, "big") for w in solve_block(roles, faults)]

    return pa.array([packed(r, f) for r, f in zip(roles.to_pylist(), faults.to_pylist())], pa.list_(pa.binary()))


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
SOLUTION = f"struct<{':bigint,'.join(COUNTS)}:bigint,audit:string,ending:string,plans:array<string>>"


def _solutions(conversations: pa.Array) -> pa.Array:
    texts = [("audit", pa.string()), ("ending", pa.string()), ("plans", pa.list_(pa.string()))]
    kind = pa.struct([*[(name, pa.int64()) for name in COUNTS], *texts])
    return pa.array([_solve(blocks) for blocks in conversations.to_pylist()], kind)


def _solve(blocks: list[dict]) -> dict:
    weights = [[None if w is None else int.from_bytes(w, "big") for w in b["weights"]] for b in blocks]
    cost, path, last = join_blocks([(len(b["roles"]), w) for b, w in zip(blocks, weights)])
    written = [written_out(state, digits, b["roles"]) for (state, digits), b in zip(path, blocks)]
    roles, faults = ("".join(b[part] for b in blocks) for part in ("roles", "faults"))
    numbered = [b for b in blocks if b["distinct"]]
    gaps = 0
    if numbered:
        shared = sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:]))
        distinct = sum(b["distinct"] for b in numbered) - shared
        gaps = min(numbered[-1]["high"] - numbered[0]["low"] + 1 - distinct, (1 << 63) - 1)
    return {
        "gaps": gaps,
        "blank": faults.count("b"),
        "duplicate": faults.count("d"),
        "truncated": faults.count("t"),
        "illegal": len(roles) - 1 - sum(roles.count(pair) for pair in ("su", "ua", "au")),
        "cost": cost,
        "audit": "".join(letters for letters, _ in written) + "I" * len(ENDINGS[last]),
        "ending": ENDINGS[last],
        "plans": [plan for _, plan in written],
    }


def repair(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation, and all conversations repaired.

    The report has ``id``; ``gaps`` in the turn numbers; how many turns have a
    fault, counted by the first that fits: ``blank`` (no visible character),
    ``duplicate`` (role and text stood earlier), ``truncated`` (no full stop,
    exclamation or question mark at the end); ``illegal`` neighbours; the
    ``cost`` of the edits and, as ``audit``, their letters.

    The second result has ``id``, ``position``, ``part``, ``role`` and ``text``,
    to be read in the order of position and part. Inserted turns are empty.

    Turns are taken by number, those without one first; equal numbers go by role
    and text. A null text counts as blank, a null or unknown role as one that no
    place fits. Rows without an id make one conversation. An empty table gives
    two empty results.
    """
    row = F.col("row")
    rows = carried(turns, text_column).select(
        row[id_column].alias("id"),
        row[turn_column].cast("bigint").alias("turn"),
        F.coalesce(row[role_column].cast("string"), F.lit("")).alias("role"),
        "text",
    )
    keys = ["id", "turn", "role", "text"]
    ordered = checkpointed(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("position", F.monotonically_increasing_id())
    )
    ended = F.rtrim(F.col("text"), F.lit(BLANKS))
    last = F.right(ended, F.lit(1))
    initial = F.substring("role", 1, 1)
    marked = ordered.select(
        "id",
        "position",
        F.lit(1).alias("kind"),
        "turn",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("role"),
        F.when(ended == "", "b").when(last.isin(".", "!", "?"), " ").otherwise("t").alias("fault"),
    )
    # The first of equal turns. A mark sorts ahead of its turn, so no join is needed.
    firsts = ordered.groupBy("id", "role", F.sha2("text", 256)).agg(F.min("position").alias("position"))
    firsts = firsts.select("id", "position", F.lit(0).alias("kind"), *[F.lit(None).alias(c) for c in ("turn", "role", "fault")])

    block = F.shiftright("position", BLOCK_BITS).alias("block")
    entries = F.sort_array(F.collect_list(F.struct("position", "kind", "turn", "role", "fault"))).alias("entries")
    blocks = marked.union(firsts).groupBy("id", block).agg(entries)
    is_turn = lambda e: e["kind"] == 1
    is_first = lambda i: F.coalesce(F.get("entries", i - 1)["kind"] == 0, F.lit(False))
    fault = lambda e, i: F.when((e["fault"] == "b") | is_first(i), e["fault"]).otherwise("d")
    numbers = F.array_distinct(F.filter(F.col("entries.turn"), lambda t: t.isNotNull()))
    blocks = blocks.select(
        "id",
        "block",
        F.array_min("entries.position").alias("first"),
        F.array_join("entries.role", "").alias("roles"),
        F.array_join(F.transform("entries", lambda e, i: F.when(is_turn(e), fault(e, i))), "").alias("faults"),
        F.size(numbers).alias("distinct"),
        F.array_min(numbers).alias("low"),
        F.array_max(numbers).alias("high"),
    ).withColumn("weights", F.arrow_udf(_block_weights, "array<binary>")("roles", "faults"))
    whole = F.sort_array(
        F.collect_list(F.struct("block", "first", "roles", "faults", "distinct", "low", "high", "weights"))
    ).alias("blocks")
    solution = F.arrow_udf(_solutions, SOLUTION)("blocks").alias("solution")
    solved = checkpointed(blocks.groupBy("id").agg(whole).select("id", "blocks.block", "blocks.first", solution))

    plans = solved.select("id", F.explode(F.arrays_zip("block", "first", "solution.plans")).alias("p")).select(
        F.col("id").alias("plan_id"), "p.block", "p.first", F.col("p.plans").alias("plan")
    )
    lookup, _ = sized_lookup(plans)
    place = (2 * (F.col("position") - F.col("first"))).cast("int")
    inserted, done = F.substr("plan", place + 1, F.lit(1)), F.substr("plan", place + 2, F.lit(1))
    named = lambda letter, other: F.when(letter == "u", ROLES["u"]).when(letter == "a", ROLES["a"]).otherwise(other)
    parts = F.array(
        F.when(inserted != " ", F.struct(F.lit(0).alias("part"), named(inserted, None).alias("role"), F.lit("").alias("text"))),
        F.when(done != "D", F.struct(F.lit(1).alias("part"), named(done, F.col("role")).alias("role"), "text")),
    )
    same = F.col("id").eqNullSafe(F.col("plan_id")) & (block == F.col("block"))
    edited = ordered.join(lookup, same).select("id", "position", F.explode(F.array_compact(parts)).alias("t"))
    endings = solved.select(
        "id", F.lit((1 << 63) - 1).alias("position"), F.posexplode(F.split("solution.ending", "")).alias("part", "letter")
    ).filter("letter != ''")
    repaired = edited.select("id", "position", "t.*").union(
        endings.select("id", "position", "part", named(F.col("letter"), None), F.lit(""))
    )
    return solved.select("id", "solution.*").drop("ending", "plans"), repaired


def digests(repaired: DataFrame) -> DataFrame:
    """``id`` and ``sha256`` of each conversation's lines ``role:text``, joined by line ends.

    Turns stream through the digest one by one, so a conversation of any length
    needs little memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((key.as_py(), line.as_py()) for b in batches for key, line in zip(b.column(0), b.column(1)))
        found = []
        for key, lines in groupby(rows, key=lambda row: row[0]):
            state = hashlib.sha256(next(lines)[1])
            for _, line in lines:
                state.update(b"\n" + line)
            found.append((key, state.hexdigest()))
            if len(found) == 10_000:
                yield batch(found)
                found = []
        if found:
            yield batch(found)

    def batch(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], ["id", "sha256"])

    in_order = repaired.repartition("id").sortWithinPartitions("id", "position", "part")
    lines = in_order.select("id", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    kind = repaired.schema["id"].dataType.simpleString()
    return lines.mapInArrow(digest, f"id {kind}, sha256 string")


def checked_conversations(turns: DataFrame, every: DataFrame) -> DataFrame:
    """The report and the digest of the repaired turns for each ``conv_id`` of ``every``.

    Conversations without turns have zeros, no edits and the digest of nothing.
    """
    report, repaired = repair(turns)
    lines = digests(repaired).withColumnRenamed("id", "lines_id")
    found = report.join(lines, F.col("id").eqNullSafe(F.col("lines_id")), "left")
    return every.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        "conv_id",
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
