"""Chat formatting: exact round trips, spans, and templates that change earlier turns. All turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from martkit.llm import chat


def made_up_turns(count, seed):
    rng = random.Random(seed)
    parts = ["<s>", "</s>", "[INST]", "[/INST]", "\\", "<", "[", "/", "s>", "INST]", "ok", " ", "\n", "é"]
    return [(rng.choice(["user", "assistant", "system", "", "<s>"]), "".join(rng.choices(parts, k=rng.randrange(8)))) for _ in range(count)]


def test_turns_read_back_from_the_parts_they_add():
    for seed in range(300):
        turns = made_up_turns(seed % 25, seed)
        parts = list(chat.added_parts(turns, chat.render_instructions))
        assert [chat.read_turn(part) for part in parts] == turns
        assert "".join(parts) == chat.render_instructions(turns)


def test_a_template_that_changes_earlier_turns_is_found():
    last_only = lambda turns: "".join(f"<{text if n == len(turns) - 1 else '-'}>" for n, (_, text) in enumerate(turns))
    assert list(chat.added_parts([("user", "a"), ("user", "b"), ("user", "c")], last_only)) == ["<a>", None, None]


def test_a_change_that_is_taken_back_is_found():
    """The first turn is shortened while there are 25 to 30 turns, and stands in full again afterwards."""
    turns = [("user", f"t{n}") for n in range(60)]
    for_a_while = lambda turns: "".join(f"<{'-' if 25 <= len(turns) <= 30 and n == 0 else text}>" for n, (_, text) in enumerate(turns))
    assert chat.added_parts(turns, for_a_while) == [f"<t{n}>" for n in range(24)] + [None] * 36


@pytest.mark.parametrize("together", [None, 8])
def test_long_conversations_are_rendered_as_a_whole(together):
    turns = [("user" if n % 2 == 0 else "assistant", f"t{n}") for n in range(40)]
    shortened = lambda turns: "".join(f"<{'-' if len(turns) > 12 and n == 0 else text}>" for n, (_, text) in enumerate(turns))
    assert chat.added_parts(turns, shortened, together) == [f"<t{n}>" for n in range(12)] + [None] * 28
    numbered = lambda turns: "".join(f"<{n}:{text}>" for n, (_, text) in enumerate(turns))
    assert chat.added_parts(turns, numbered, together) == [f"<{n}:t{n}>" for n in range(40)]

    def user_first(turns):
        if turns and turns[0][0] != "user":
            raise ValueError("a conversation starts with the user")
        return "".join(f"<{text}>" for _, text in turns)

    for first in (0, 2):
        assert chat.added_parts(turns[first:], user_first, together) == [f"<t{n}>" for n in range(first, 40)]
    assert chat.added_parts([turns[0], *turns], user_first, together) == ["<t0>", *(f"<t{n}>" for n in range(40))]


def test_conversations_with_odd_rows(spark):
    rows = [(1, n, *turn) for n, turn in enumerate(made_up_turns(40, 1))] + [(2, None, None, None), (2, 1, "user", "hi"), (None, 3, "assistant", "yes"), (3, 1, "user", "x"), (3, 1, "user", "x"), (4, 0, "assistant", "long " * 300_000)]
    random.Random(4).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("position", F.lit("clash"))
    formatted = chat.format_turns(turns)
    found = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    for conversation in {r[0] for r in rows}:
        own = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == conversation))
        said = "".join(text for *_, role, text in own if role == "assistant")
        row = found[conversation]
        assert row.n_turns == len(own) and row.loss_chars == len(said) and row.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert row.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for *_, role, text in own).encode()).hexdigest()
        assert row.formatted_chars == len(chat.render_instructions([(role, text) for *_, role, text in own]))
    assert chat.conversation_digests(chat.format_turns(turns.limit(0))).collect() == []
