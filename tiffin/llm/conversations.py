"""Repair of chat transcripts: the cheapest edits that give each conversation a proper order of turns.

A proper conversation may open with a system turn, and after that user and assistant take turns, the
assistant having the last word.  A repair is a derivation: items state how far the turns are read and
who speaks next, and each edit deduces one item from others at a cost.  Knuth's algorithm for lightest
derivations ("A generalization of Dijkstra's algorithm", 1977) pops items in order of (cost, edits)
until the goal is final.

Long conversations are cut into pieces.  All edits of a piece are worked out for each way to enter it,
and a second derivation chains the pieces.  So a task holds a few characters per turn of a
conversation, never all its texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.session import materialize

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Turns and characters in one piece of a conversation.
PIECE_TURNS, PIECE_CHARS = 200, 1 << 20

#: Who has spoken: nobody, only the system, the user last, the assistant last.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
#: Who may speak next, and who has spoken then.
NEXT = {NOBODY: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {"u": "user", "a": "assistant"}

_SPACE = r"\x20\x09-\x0D"


class Deduction(NamedTuple):
    """``item`` follows from ``premises`` at ``cost``; ``edits`` go to the end of the premises' edits."""

    item: Hashable
    premises: tuple[Hashable, ...]
    cost: int
    edits: str


class Derived(NamedTuple):
    cost: int
    edits: str
    by: Deduction | None


def lightest_derivations(
    axioms: Iterable[Hashable], deductions: list[Deduction], goals: set[Hashable]
) -> dict[Hashable, Derived]:
    """The least (cost, edits) of each item that becomes final before all ``goals`` are.

    Costs add up and edits only grow at their end, so a conclusion is never lighter than its premises.
    Of two lists of edits for one item at equal cost none begins with the other (the rest would be
    insertions, which cost something), so what follows doesn't change their order.
    """
    uses, missing = defaultdict(list), [len(d.premises) for d in deductions]
    for i, deduction in enumerate(deductions):
        for premise in deduction.premises:
            uses[premise].append(i)
    agenda = [(0, "", -1, item) for item in axioms]
    heapify(agenda)
    final: dict[Hashable, Derived] = {}
    while agenda and not goals <= final.keys():
        cost, edits, i, item = heappop(agenda)
        if item in final:
            continue
        final[item] = Derived(cost, edits, deductions[i] if i >= 0 else None)
        for i in uses[item]:
            missing[i] -= 1
            if not missing[i]:
                new = deductions[i]
                known = [final[premise] for premise in new.premises]
                heappush(
                    agenda, (sum(x.cost for x in known) + new.cost, "".join(x.edits for x in known) + new.edits, i, new.item)
                )
    return final


@lru_cache(maxsize=1 << 16)
def piece_repairs(initials: str, faults: str, spoken: int) -> dict[int, tuple[int, str]]:
    """The lightest edits of some turns after ``spoken``, for each speaker that may have the last word.

    ``initials`` and ``faults`` have a character per turn: the role's first one, and ``.`` (none),
    ``b`` (blank), ``d`` (duplicate) or ``t`` (truncated).  Items are (turns read, last speaker) and
    (turn number,), the turn itself.
    """
    n, deductions = len(initials), []
    for i in range(n + 1):
        for last, follow in NEXT.items():
            for role in follow.keys() & ROLES.keys():
                deductions.append(Deduction((i, follow[role]), ((i, last),), INSERT, "I"))
            if i == n:
                continue
            turn = ((i, last), (i,))
            deductions.append(Deduction((i + 1, last), turn, DELETE, "D"))
            if faults[i] in "bd":
                continue
            extra = TRUNCATED if faults[i] == "t" else 0
            if initials[i] in follow:
                deductions.append(Deduction((i + 1, follow[initials[i]]), turn, extra, "K"))
            for role in follow.keys() & ROLES.keys():
                deductions.append(Deduction((i + 1, follow[role]), turn, REROLE + extra, "R"))
    goals = {(n, last) for last in NEXT}
    final = lightest_derivations([(0, spoken), *((i,) for i in range(n))], deductions, goals)
    return {last: final[n, last][:2] for last in NEXT if (n, last) in final}


def repair(pieces: list[tuple[str, str]]) -> tuple[int, list[str]]:
    """The cost of the lightest repair of a conversation and its edits in each piece."""
    deductions, entries = [], {NOBODY}
    for k, (initials, faults) in enumerate(pieces):
        exits = set()
        for spoken in entries:
            for last, (cost, edits) in piece_repairs(initials, faults, spoken).items():
                deductions.append(Deduction((k + 1, last), ((k, spoken),), cost, edits))
                exits.add(last)
        entries = exits
    deductions += [Deduction("done", ((len(pieces), last),), 0, "") for last in (NOBODY, ASSISTANT)]
    final = lightest_derivations([(0, NOBODY)], deductions, {"done"})
    edits, item = [], final["done"].by.premises[0]
    while (by := final[item].by) is not None:
        edits.append(by.edits)
        item = by.premises[0]
    return final["done"].cost, edits[::-1]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of conversations from sorted turns, numbered in the same order."""
    number = TaskContext.get().partitionId() << 32
    last, held, size = None, [], 0

    def piece() -> pa.RecordBatch:
        initials, faults, roles, texts = zip(*held)
        turns = pa.StructArray.from_arrays([pa.array(roles, pa.string()), pa.array(texts, pa.string())], ["role", "text"])
        return pa.RecordBatch.from_arrays(
            [last_column, pa.array([number]), pa.array(["".join(initials)]), pa.array(["".join(faults)]),
             pa.ListArray.from_arrays(pa.array([0, len(held)], pa.int32()), turns)],
            ["conv_id", "piece", "initials", "faults", "turns"],
        )

    last_column = None
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("initial", "fault", "role", "text")]
        for i, conversation in enumerate(batch.column("conv_id").to_pylist()):
            if held and (conversation != last or len(held) == PIECE_TURNS or size >= PIECE_CHARS):
                yield piece()
                number, held, size = number + 1, [], 0
            if not held:
                last, last_column = conversation, batch.column("conv_id").slice(i, 1)
            held.append([column[i] for column in columns])
            size += len(columns[3][i])
    if held:
        yield piece()


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lightest repair of each conversation from the initials and faults of its pieces."""
    for batch in batches:
        out = []
        for pieces in batch.column("pieces").to_pylist():
            initials = "".join(p["initials"] for p in pieces)
            illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
            cost, edits = repair([(p["initials"], p["faults"]) for p in pieces])
            spoken, steps = NOBODY, []
            for p, marks in zip(pieces, edits):
                before, read = spoken, 0
                for mark in marks:
                    if mark in "KRI":
                        role = p["initials"][read] if mark == "K" else min(NEXT[spoken].keys() & ROLES.keys())
                        spoken = NEXT[spoken][role]
                    read += mark != "I"
                steps.append({"piece": p["piece"], "spoken": before, "edits": marks})
            out.append((illegal, cost, "".join(edits), steps))
        illegal, cost, audit, steps = zip(*out) if out else ((),) * 4
        kind = pa.list_(pa.struct([("piece", pa.int64()), ("spoken", pa.int32()), ("edits", pa.string())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(illegal, pa.int64()), pa.array(cost, pa.int64()),
             pa.array(audit, pa.string()), pa.array(steps, kind)],
            ["conv_id", "illegal", "cost", "audit", "steps"],
        )


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns of each piece after its edits."""
    for batch in batches:
        row, number, roles, texts = [], [], [], []
        for i, (turns, spoken, edits) in enumerate(
            zip(*(batch.column(name).to_pylist() for name in ("turns", "spoken", "edits")))
        ):
            ahead = iter(turns)
            for mark in edits:
                turn = {"role": "", "text": ""} if mark == "I" else next(ahead)
                if mark == "D":
                    continue
                role = turn["role"][:1] if mark == "K" else min(NEXT[spoken].keys() & ROLES.keys())
                spoken = NEXT[spoken][role]
                row.append(i)
                number.append(len(number))
                roles.append(turn["role"] if mark == "K" else ROLES[role])
                texts.append(turn["text"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id").take(pa.array(row, pa.int64())), batch.column("piece").take(pa.array(row, pa.int64())),
             pa.array(number, pa.int64()), pa.array(roles, pa.string()), pa.array(texts, pa.string())],
            ["conv_id", "piece", "number", "role", "text"],
        )


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and edits of each conversation of ``turns`` (conv_id, turn, role, text), and its new turns.

    The first result has a row per conv_id: ``gaps`` (turn numbers missing between the first and the
    last), ``blank``, ``duplicate`` and ``truncated`` turns (the first fault of each), ``illegal``
    neighbours, and the ``cost`` and ``audit`` of the edits: K keeps a turn, R gives it another role, D
    deletes it and I inserts an empty one.  The second has the repaired turns: ``conv_id``, ``piece``
    and ``number`` (their order), ``role``, ``text``.

    Blank turns, and those whose role and text were seen earlier, are always deleted.  A truncated turn,
    one that doesn't end in ``.``, ``!`` or ``?``, costs extra unless it is deleted.  NULL roles and
    texts count as empty, NULL turn numbers come first, and turns of one number are ordered by role and
    text.  NULL is a conversation of its own.  Other columns are ignored.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), F.left(text, F.lit(100)).alias("head"),
        F.md5(F.concat_ws("\n", role, text)).alias("said"), F.monotonically_increasing_id().alias("id"),
    )
    place = F.struct("turn", "id")
    first = rows.groupBy(F.col("conv_id").alias("conv"), F.col("said").alias("same")).agg(F.min(place).alias("first"))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-")
    fault = (
        F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "b").when(~place.eqNullSafe(F.col("first")), "d")
        .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), "t").otherwise(".")
    )
    order = ["conv_id", "turn", "role", "head", "said", "id"]
    judged = materialize(
        rows.join(first, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("said") == F.col("same")))
        .select(*order, "text", initial.alias("initial"), fault.alias("fault"))
    )
    kind = turns.schema["conv_id"].dataType.simpleString()
    pieces = materialize(
        judged.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "role", "text", "initial", "fault")
        .mapInArrow(
            _cut, f"conv_id {kind}, piece long, initials string, faults string, turns array<struct<role: string, text: string>>"
        )
    )
    chosen = materialize(
        pieces.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("piece", "initials", "faults"))).alias("pieces"))
        .mapInArrow(
            _choose,
            f"conv_id {kind}, illegal long, cost long, audit string, "
            "steps array<struct<piece: bigint, spoken: int, edits: string>>",
        )
    )
    counts = judged.groupBy(F.col("conv_id").alias("conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")],
    )
    report = chosen.join(counts, F.col("conv_id").eqNullSafe(F.col("conv"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )
    steps = chosen.select(F.inline("steps"))
    repaired = pieces.join(steps, "piece").select("conv_id", "piece", "turns", "spoken", "edits").mapInArrow(
        _edit, f"conv_id {kind}, piece long, number long, role string, text string"
    )
    return report, repaired


def with_text_digest(report: DataFrame, repaired: DataFrame) -> DataFrame:
    """``report`` with a digest of each conversation's repaired turns, ``role:text`` on a line each."""
    line = F.struct("piece", "number", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = repaired.groupBy(F.col("conv_id").alias("conv")).agg(F.sort_array(F.collect_list(line)).alias("lines"))
    digest = F.sha2(F.concat_ws("\n", F.coalesce(F.col("lines.line"), F.array().cast("array<string>"))), 256)
    joined = report.join(lines, F.col("conv_id").eqNullSafe(F.col("conv")), "left")
    return joined.select(*report.columns, digest.alias("repaired_sha256"))
