"""Repair of transcripts against a plain search over all edits.  All turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

from tiffin.llm import conversations

PROPER = re.compile(r"(s?(ua)+)?")


def _best(initials: str, faults: str, limit: int = 12) -> tuple[int, str]:
    """The lightest edits by trying them all, up to a cost."""
    best = (limit + 1, "")
    stack = [(0, 0, "", "")]
    while stack:
        i, cost, edits, roles = stack.pop()
        if (cost, edits) > best and cost >= best[0]:
            continue
        if i == len(initials) and PROPER.fullmatch(roles):
            best = min(best, (cost, edits))
        if cost + 5 <= limit:
            stack += [(i, cost + 5, edits + "I", roles + r) for r in "ua"]
        if i < len(initials):
            stack.append((i + 1, cost + 2, edits + "D", roles))
            if faults[i] not in "bd":
                cost += 5 * (faults[i] == "t")
                stack.append((i + 1, cost, edits + "K", roles + initials[i]))
                stack += [(i + 1, cost + 1, edits + "R", roles + r) for r in "ua"]
    return best


def test_repairs_are_the_lightest():
    for n in range(4):
        for initials in map("".join, itertools.product("sua-", repeat=n)):
            for faults in map("".join, itertools.product(".bt", repeat=n)):
                cost, edits = conversations.repair([(initials, faults)])
                assert (cost, "".join(edits)) == _best(initials, faults), (initials, faults)


def test_pieces_do_not_change_the_repair():
    draw = random.Random(2)
    for _ in range(150):
        n = draw.randint(1, 30)
        initials, faults = ("".join(draw.choices(x, w, k=n)) for x, w in (("sua-", (1, 8, 8, 1)), (".bdt", (8, 1, 1, 2))))
        cuts = sorted({0, n, *draw.choices(range(n), k=4)})
        whole = conversations.repair([(initials, faults)])
        parts = conversations.repair([(initials[a:b], faults[a:b]) for a, b in zip(cuts, cuts[1:])])
        assert (whole[0], "".join(whole[1])) == (parts[0], "".join(parts[1]))


def _rows(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, piece string")


def test_faults_edits_and_texts(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 1, "user", "One?"), (2, 1, "user", "One?"), (2, 3, "assistant", "Two. "), (2, 9, "user", " \t"),
        (3, 0, "assistant", "Yes."), (3, 1, "assistant", "No."), (3, None, None, None),
        (None, None, "user", "cut off"), (None, None, "assistant", "Fine."),
    ]
    report, repaired = conversations.repair_conversations(_rows(spark, rows))
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (6, 1, 1, 0, 1, 4, "KDKD"),
        3: (0, 1, 0, 0, 2, 3, "DRK"),
        None: (0, 0, 0, 1, 0, 4, "DD"),
    }
    turns = [(r.conv_id, r.role, r.text) for r in repaired.orderBy("conv_id", "piece", "number").collect()]
    assert turns == [
        (1, "system", "Be kind."), (1, "user", "Hi!"), (1, "assistant", "Hello."), (2, "user", "One?"),
        (2, "assistant", "Two. "), (3, "user", "Yes."), (3, "assistant", "No."),
    ]
    assert conversations.with_text_digest(report, repaired).count() == 4
    report, repaired = conversations.repair_conversations(_rows(spark, rows).limit(0))
    assert report.collect() == repaired.collect() == []


def test_one_long_conversation(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE_TURNS", 50)
    rows = [(7, i, "user" if i % 2 == 0 or i == 501 else "assistant", f"Turn {i}.") for i in range(1000)]
    report, repaired = conversations.repair_conversations(_rows(spark, rows).repartition(6))
    (row,) = report.collect()
    assert (row.cost, row.audit) == (1, "K" * 501 + "R" + "K" * 498)
    texts = [r.text for r in repaired.orderBy("piece", "number").collect()]
    assert texts == [f"Turn {i}." for i in range(1000)]
