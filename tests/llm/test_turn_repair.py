"""Repair of damaged conversations against a search over all edits."""

from __future__ import annotations

import itertools
import random
import re
from hashlib import sha256

from almanac.llm.turn_repair import COSTS, TRUNCATED_COST, audit_conversations, cheapest_edits, repair_report, repaired_turns

SOUND = re.compile("(s?(ua)+)?")


def brute(letters: str) -> tuple[int, str]:
    """Cheapest edits by trying all, with up to two turns inserted at each place."""
    best = (10**9, "")
    options = [["", "D"] if x == "x" else ["K", "R", "D"] for x in letters]
    for edits in itertools.product(*([o for o in opts if o] for opts in options)):
        for inserted in itertools.product(range(3), repeat=len(letters) + 1):
            audit = "".join("I" * n + e for n, e in zip(inserted, [*edits, ""], strict=True))
            cost = sum(COSTS[e] for e in audit)
            cost += TRUNCATED_COST * sum(x.isupper() for x, e in zip(letters, edits, strict=True) if e != "D")
            if (cost, audit) >= best:
                continue
            own = iter(letters)
            shown = [(e, None if e == "I" else next(own).lower()) for e in audit]
            slots = [{x} if e == "K" else {"u", "a"} for e, x in shown if e != "D"]
            if any(SOUND.fullmatch("".join(roles)) for roles in itertools.product(*slots)):
                best = (cost, audit)
    return best


def test_equals_search_over_all_edits():
    for n in range(4):
        for letters in itertools.product("suaUAoOx", repeat=n):
            if n < 3 or letters[0] in "sU":
                assert cheapest_edits("".join(letters)) == brute("".join(letters)), letters


def test_long_conversation_is_solved_in_pieces():
    draw = random.Random(1)
    letters = "".join(draw.choices("uaUAx", [9, 9, 1, 1, 1], k=20_000))
    cost, audit = cheapest_edits(letters)
    assert cost > 0
    assert len(audit.replace("I", "")) == len(letters)
    assert cheapest_edits("ua" * 5_000) == (0, "K" * 10_000)


ROWS = [  # made-up conversations
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hello."),
    (1, 2, "assistant", "Hi!"),
    (2, 0, "user", "One."),
    (2, 0, "user", "One."),
    (2, 3, "user", "Two"),
    (2, None, "assistant", " \t\n"),
    (3, 5, "tool", "Odd."),
    (None, 1, None, "Who?"),
    (None, 2, "assistant", "Me."),
]


def test_faults_and_repaired_turns(spark):
    rows = spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn long, role string, text string, n string")
    audits = {r.conv_id: tuple(r)[1:] for r in audit_conversations(rows).collect()}
    assert audits == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 2, *brute("xuxU")),
        3: (0, 0, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 1, 1, "RK"),
    }
    turns = repaired_turns(rows, audit_conversations(rows)).where("conv_id is null or conv_id = 1").collect()
    assert sorted(((r.conv_id or 0, r.n, r.role, r.text) for r in turns)) == [
        (0, 1, "user", "Who?"),
        (0, 2, "assistant", "Me."),
        (1, 1, "system", "Be brief."),
        (1, 2, "user", "Hello."),
        (1, 3, "assistant", "Hi!"),
    ]


def test_inserted_turns_and_lost_conversations(spark):
    kind = "conv_id long, turn long, role string, text string"
    texts = [(1, n, "user" if n % 2 else "assistant", f"Line {n}.") for n in range(3, 7)] + [(1, 8, "assistant", "End.")]
    rows = spark.createDataFrame(texts, kind)
    found = {r.conv_id: r for r in repair_report(rows, spark.createDataFrame([(1,), (1,), (9,)], "conv_id long")).collect()}
    assert found[1].audit == brute("uauaa")[1]
    kept = [(role, text) for (_, _, role, text), e in zip(texts, found[1].audit, strict=True) if e == "K"]
    assert found[1].repaired_sha256 == sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
    assert (found[9].gaps, found[9].cost, found[9].audit) == (0, 0, "")
    assert found[9].repaired_sha256 == sha256(b"").hexdigest()
    assert repair_report(spark.createDataFrame([], kind), spark.createDataFrame([], kind)).count() == 0
