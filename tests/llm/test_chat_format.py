"""Formatted conversations read back exactly; all turns are made up for these tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidewater.llm import chat_format as chat

TURNS = f"conv_id bigint, turn bigint, role string, parts {chat.PARTS}, line string"


def _text(text):
    return ("text", text, None, None, None, None, None)


def test_attachments_keep_their_order_and_place(spark):
    image, clip = ("image", None, "img/7.png", 56, 57, None, None), ("audio", None, "clip.wav", None, None, 2.0, None)
    pages, unknown = ("document", None, "a.pdf", None, None, None, 3), ("image", None, None, None, None, None, None)
    rows = [(1, 2, "assistant", [_text("It is"), clip, _text(" a [IMAGE]")], "x"), (1, 1, "user", [_text("What"), image, pages, _text("?"), None], "x"),
            (1, None, "system", None, "x"), (None, 1, "user", [_text("lost")], "x"), (2, 1, None, [unknown], "x")]
    found = {r.conv_id: r for r in chat.format_chats(spark.createDataFrame(rows, TURNS)).collect()}
    one = found[1]
    assert sorted(found) == [1, 2]
    assert one.formatted == ("[TURN]system[SAYS]</s>[TURN]user[SAYS]What[IMAGE][DOCUMENT]?</s>"
                             "[TURN]assistant[SAYS]It is[AUDIO] a [\\IMAGE]</s>")
    assert [one.formatted[s["from"]:s["to"]] for s in one.loss] == ["It is", " a [\\IMAGE]"]
    assert [(a.kind, a.reference, a.tokens) for a in one.attachments] == [("image", "img/7.png", 6), ("document", "a.pdf", 3072), ("audio", "clip.wav", 25)]
    assert all(one.formatted[a.at:].startswith(chat.PLACEHOLDERS[a.kind]) for a in one.attachments)
    assert one.expanded_tokens == 3103 and found[2].expanded_tokens == 1


def test_round_trip_of_texts_full_of_control_strings(spark):
    rng = random.Random(5)
    bits = [chat.TURN, chat.SAYS, chat.END, *chat.PLACEHOLDERS.values(), *chat.FOREIGN, "\\", "<", "[", "</s", "$1", "漢😀", "\n", "", " "]
    rows = [(conv, turn, rng.choice(["user", "assistant", None, "[SAYS]"]), [_text("".join(rng.choices(bits, k=rng.randint(0, 9))) or None)], "x")
            for conv in range(150) for turn in range(rng.randint(1, 6))] + [(500, 0, "assistant", [_text("long </s> " * 50_000)], "x")]
    chats = chat.format_chats(spark.createDataFrame(rows, TURNS).repartition(4))
    found = chats.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_learned(F.col("formatted"), F.col("loss")).alias("learned"))
    for r in found.collect():
        said = [(role or "", parts[0][1] or "") for conv, _, role, parts, _ in rows if conv == r.conv_id]
        assert [(t.role, "".join(p.text for p in t.parts)) for t in r.turns] == said
        assert "".join(r.learned) == "".join(text for role, text in said if role == "assistant")


def test_repeated_turns_and_no_turns(spark):
    rows = spark.createDataFrame([(1, 1, "user", [_text("b"), _text("c")], "x")] * 2 + [(1, 1, "user", [_text("a")], "x")], TURNS)
    assert [r.formatted for r in chat.format_chats(rows).collect()] == ["[TURN]user[SAYS]a</s>" + "[TURN]user[SAYS]bc</s>" * 2]
    assert chat.format_chats(rows.limit(0)).count() == 0
