"""Format conversations for training, and know where every turn went.

The template is a black box that renders a list of turns to one string. Rendering one turn more and
comparing with the string before shows the part that the turn added; a template that changes what it had
written earlier is thereby found out.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

Turn = tuple[str, str]
#: Rows returned at once.
BATCH_TURNS = 1000

CONTROL = r"(?=/?s>|/?INST\])"


def escape(text: str) -> str:
    """The text with a backslash put into each of ``<s> </s> [INST] [/INST]``, or one more if it had some there."""
    return re.sub(r"([<\[]\\*)" + CONTROL, r"\1\\", text)


def unescape(text: str) -> str:
    return re.sub(r"([<\[]\\*)\\" + CONTROL, r"\1", text)


def render_instructions(turns: Iterable[Turn]) -> str:
    """User turns in ``[INST]`` marks, assistant turns up to ``</s>``, other roles named between ``<s>`` marks."""
    marks = {"user": ("[INST]", "[/INST]"), "assistant": ("", "</s>")}
    parts = []
    for role, text in turns:
        before, after = marks.get(role) or (f"<s>{escape(role)}<s>", "</s>")
        parts.append(before + escape(text) + after)
    return "".join(parts)


def read_turn(formatted: str) -> Turn:
    """The role and text of one turn as ``render_instructions`` wrote it."""
    if formatted.startswith("[INST]"):
        return "user", unescape(formatted[len("[INST]") : -len("[/INST]")])
    if formatted.startswith("<s>"):
        role, _, text = formatted[len("<s>") : -len("</s>")].partition("<s>")
        return unescape(role), unescape(text)
    return "assistant", unescape(formatted[: -len("</s>")])


def added_parts(turns: Sequence[Turn], render: Callable[[list[Turn]], str], together: int | None = None) -> list[str | None]:
    """What each turn adds to the rendered conversation; None from the turn on that changes what stood before.

    Every turn is rendered with all turns before it, in time that grows with the square of their number. For a
    template known not to change a turn and change it back later, ``together`` saves that: the parts of longer
    conversations are then found so many turns at a time (two at least) and compared with the whole rendering at
    turn counts that double and at the end.
    """
    if together and len(turns) > together:
        try:
            parts = _parts_of_excerpts(turns, render, together)
        except Exception:  # a template may refuse a conversation that starts halfway
            parts = [None]
        counts = [len(turns)]
        while counts[-1] > 2 * together:
            counts.append(counts[-1] // 2)
        if None not in parts and all(render(list(turns[:n])) == "".join(parts[:n]) for n in reversed(counts)):
            return parts
    return _parts_of_prefixes(turns, render)


def _parts_of_excerpts(turns: Sequence[Turn], render: Callable[[list[Turn]], str], together: int) -> list[str | None]:
    parts = _parts_of_prefixes(turns[:together], render)
    while len(parts) < len(turns) and parts[-1] is not None:
        parts += _parts_of_prefixes(turns[len(parts) - 1 : len(parts) - 1 + together], render)[1:]
    return parts


def _parts_of_prefixes(turns: Sequence[Turn], render: Callable[[list[Turn]], str]) -> list[str | None]:
    parts, before = [], render([])
    for n in range(1, len(turns) + 1):
        now = render(list(turns[:n]))
        if not now.startswith(before):
            return parts + [None] * (len(turns) - len(parts))
        parts.append(now[len(before) :])
        before = now
    return parts


def format_turns(
    turns: DataFrame, render: Callable[[list[Turn]], str] = render_instructions,
    id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text", together: int | None = None,
) -> DataFrame:
    """``(id, position, start, formatted)`` for every row: its turn as rendered, and where that starts in the conversation.

    Turns are ordered by turn number, equal ones by role and text; a null role or text counts as empty and
    rows without id form one conversation. ``start`` and ``formatted`` are null from the turn on at which the
    template changes earlier output; ``together`` is that of ``added_parts``. One conversation at a time is held in a task, since a template reads it whole.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out = []
        for conversation, own in itertools.groupby(rows, key=lambda row: row[0]):
            start = 0
            for position, added in enumerate(added_parts([(role or "", text or "") for _, role, text in own], render, together)):
                out.append((conversation, position, None if added is None else start, added))
                start += len(added or "")
                if len(out) == BATCH_TURNS:
                    yield as_batch(out)
                    out = []
        if out:
            yield as_batch(out)

    def as_batch(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), [id_type, pa.int64(), pa.int64(), pa.string()])], ["id", "position", "start", "formatted"])

    rows = turns.select(F.col(id_column).alias("id"), F.col(turn_column).alias("turn"), F.col(role_column).alias("role"), F.col(text_column).alias("text"))
    id_type = to_arrow_type(rows.schema["id"].dataType)
    ordered = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").select("id", "role", "text")
    return ordered.mapInArrow(of_batches, f"id {rows.dtypes[0][1]}, position long, start long, formatted string").withColumnRenamed("id", id_column)


def conversation_digests(formatted: DataFrame, id_column: str = "conv_id", learnt_role: str = "assistant") -> DataFrame:
    """Per conversation, read back from its formatted turns: lengths and digests of all turns and of what is learnt.

    Returns ``(id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``. The first digest is over
    role and text of each turn, each followed by a line break; the second over the texts of ``learnt_role``.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, row = object(), None
        for batch in batches:
            done = []
            for conversation, text in zip(*(column.to_pylist() for column in batch.columns)):
                if conversation != current:
                    done += [row] * (row is not None)
                    current, row = conversation, [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, said = read_turn(text)
                row[1] += 1
                row[2].update(f"{role}\n{said}\n".encode())
                if role == learnt_role:
                    row[3] += len(said)
                    row[4].update(said.encode())
                row[5] += len(text)
            yield as_batch(done)
        yield as_batch([row] * (row is not None))

    def as_batch(rows: list[list]) -> pa.RecordBatch:
        plain = [[r[0], r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5]] for r in rows]
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in plain], schema)

    rows = formatted.where("formatted IS NOT NULL").repartition(id_column).sortWithinPartitions(id_column, "position").select(id_column, "formatted")
    kind = rows.dtypes[0][1]
    schema = pa.schema([(id_column, {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return rows.mapInArrow(of_batches, f"`{id_column}` {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
