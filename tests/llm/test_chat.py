from __future__ import annotations

import hashlib
import itertools
import random

from pyspark.sql import functions as F

from almanac.llm.chat import conversation_digests, format_conversations, parse

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_turns():
    """Chat turns made up for the test, built from the template's own markers."""
    rng = random.Random(1)
    bits = ["</turn>", "\n", "<turn ", "assistant", ">", "<", "\\", "\\b", "\\l", "\\\\g", "é", " ", "</turn>\n", "ok"]
    rows = [(1, 0, "user", None, None), (1, 1, "assistant", "", None), (2, 0, "assistant", "\\", None)]
    for conv in range(3, 120):
        for turn in range(rng.randrange(1, 6)):
            role = rng.choice(["user", "assistant", "system", "a>\nb", "</turn>\n", "\\l", None])
            rows.append((conv, turn, role, "".join(rng.choices(bits, k=rng.randrange(7))), "clash"))
    rng.shuffle(rows)
    return rows


def test_digests_read_back_the_source(spark):
    rows = made_up_turns()
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    for conv, turns in itertools.groupby(sorted(rows, key=lambda r: r[:2]), key=lambda r: r[0]):
        turns = [(role or "", text or "") for _, _, role, text, _ in turns]
        trained = "".join(text for role, text in turns if role == "assistant")
        r = found.pop(conv)
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(trained), sha(trained))
    assert not found


def test_text_without_markers_is_written_as_it_is(spark):
    # Made-up turns.
    rows = [(1, 0, "user", "is 1 < 2 > 0?", None), (1, 1, "assistant", "C:\\temp\nyes", None)]
    row = format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert row.formatted == "<turn user>\nis 1 < 2 > 0?</turn>\n<turn assistant>\nC:\\temp\nyes</turn>\n"
    assert [row.formatted[s.start : s.start + s.length] for s in row.loss_spans] == ["C:\\temp\nyes"]


def test_order_repeats_null_keys_and_empty_tables(spark):
    # Made-up turns.
    rows = [(None, 2, "user", "c", None), (None, None, "user", "a", None), (None, 2, "user", "b", None)] * 2
    conversations = spark.createDataFrame(rows, SCHEMA)
    turns = format_conversations(conversations).select(parse(F.col("formatted")).alias("t")).first().t
    assert [t.text for t in turns] == ["a", "a", "b", "b", "c", "c"]
    assert conversation_digests(conversations.limit(0)).count() == 0
