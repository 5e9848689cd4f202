"""Chat formatting: conversations as one training text each, with the spans a model learns from.

A turn is written as `<|turn|>role<|text|>text<|end|>` and a line end. Marks inside roles and texts
are escaped, so a text can never open or close a turn: backslashes right before a mark or at the
end of a part are doubled, and one more stands before a mark that belongs to the text. Reading back
is exact.

The texts are put together as columns: numpy computes the length of each piece, its offset in the
result and the source index of each byte, and one gather fills the buffer of the Arrow column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewatch.llm.common import slices

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_MARK = re.compile(r"<\|(?:turn|text|end)\|>")
_SCHEMA = "conv_id long, formatted string, loss_starts array<long>, loss_ends array<long>"


def _slashes(part: str, end: int) -> int:
    """How many backslashes stand right before `end`."""
    start = end
    while start and part[start - 1] == "\\":
        start -= 1
    return end - start


def escape(part: str) -> str:
    pieces, start = [], 0
    for mark in _MARK.finditer(part):
        pieces += [part[start : mark.start()], "\\" * (_slashes(part, mark.start()) + 1), mark[0]]
        start = mark.end()
    return "".join([*pieces, part[start:], "\\" * _slashes(part, len(part))])


def unescape(part: str) -> str:
    pieces, start = [], 0
    for mark in _MARK.finditer(part):
        pieces += [part[start : mark.start() - (_slashes(part, mark.start()) + 1) // 2], mark[0]]
        start = mark.end()
    return "".join([*pieces, part[start : len(part) - _slashes(part, len(part)) // 2]])


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation: role and text."""
    cuts = [mark.start() for mark in _MARK.finditer(formatted) if _slashes(formatted, mark.start()) % 2 == 0]
    return [
        (unescape(formatted[turn + len(TURN) : text]), unescape(formatted[text + len(TEXT) : end]))
        for turn, text, end in zip(cuts[::3], cuts[1::3], cuts[2::3], strict=True)
    ]


def _escaped(column: pa.Array) -> pa.Array:
    """The column with its few parts that need it escaped; null is empty."""
    column = pc.fill_null(column.cast(pa.string()), "")
    odd = pc.or_(pc.match_substring(column, "|>"), pc.ends_with(column, "\\"))
    if not pc.any(odd).as_py():
        return column
    return pc.replace_with_mask(column, odd, pa.array([escape(x) for x in column.filter(odd).to_pylist()], pa.string()))


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a string column: all bytes, and the start and length of each value."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data, ends[:-1], np.diff(ends)


def _assemble(turns: pa.Table, learned: str) -> pa.RecordBatch:
    """One row for each run of equal conv_id."""
    column = lambda name: turns.column(name).combine_chunks()
    ids = column("conv_id").to_numpy()
    first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    marks = [x.encode() for x in (TURN, TEXT, END + "\n")]
    role, text = _escaped(column("role")), _escaped(column("text"))
    (roles, role_at, role_size), (texts, text_at, text_size) = _bytes(role), _bytes(text)
    pool = np.concatenate([np.frombuffer(b"".join(marks), np.uint8), roles, texts])
    size = np.empty((len(ids), 5), np.int64)
    source = np.empty((len(ids), 5), np.int64)
    at = np.cumsum([0, *map(len, marks)])
    for k, (where, length) in enumerate((
        (at[0], len(marks[0])), (at[3] + role_at, role_size), (at[1], len(marks[1])),
        (at[3] + len(roles) + text_at, text_size), (at[2], len(marks[2])),
    )):
        source[:, k], size[:, k] = where, length
    size, source = size.ravel(), source.ravel()
    ends = np.cumsum(size)
    total = int(ends[-1])
    buffer = pool[np.repeat(source - (ends - size), size) + np.arange(total)]
    rows = np.append((ends - size)[::5][first], total)

    shown = np.column_stack([pc.utf8_length(role).to_numpy(), pc.utf8_length(text).to_numpy()]).astype(np.int64)
    turn_size = shown.sum(1) + sum(map(len, marks))
    turn_at = np.cumsum(turn_size) - turn_size
    group = np.cumsum(np.r_[True, ids[1:] != ids[:-1]]) - 1
    start = turn_at - turn_at[first][group] + len(marks[0]) + shown[:, 0] + len(marks[1])
    loss = pc.fill_null(pc.equal(column("role"), learned), False).to_numpy(zero_copy_only=False)
    lists = np.append(0, np.cumsum(np.bincount(group[loss], minlength=len(first)))).astype(np.int32)
    listed = lambda values: pa.ListArray.from_arrays(pa.array(lists), pa.array(values[loss]))
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(rows), pa.py_buffer(buffer))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[first]), formatted.cast(pa.string()), listed(start), listed(start + shown[:, 1])],
        ["conv_id", "formatted", "loss_starts", "loss_ends"],
    )


def format_conversations(turns: DataFrame, learned: str = "assistant", batch_bytes: int = 16_000_000) -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text): its formatted text and loss spans.

    Turns stand in the order of `turn`, equal ones in the order of role and text; nulls come first.
    A null role or text is empty; rows with a null conv_id form one conversation with id null's
    stand-in, the smallest long. `loss_starts` and `loss_ends` give, in characters, the texts of the
    role `learned`. Only one conversation has to fit in memory, as it is one value of the result.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            new = pa.Table.from_batches([batch])
            if not len(new):
                continue
            ids = new.column("conv_id").to_numpy()
            last = int(np.searchsorted(ids, ids[-1]))  # the last conversation may go on in the next batch
            if held and (last or held[-1].column("conv_id")[-1].as_py() != ids[0]):
                whole = pa.concat_tables([*held, new.slice(0, last)])
                held = []
                yield from pieces(whole)
            elif last:
                yield from pieces(new.slice(0, last))
            held.append(new.slice(last))
        if held:
            yield from pieces(pa.concat_tables(held))

    def pieces(whole: pa.Table) -> Iterator[pa.RecordBatch]:
        ids = whole.column("conv_id").to_numpy()
        first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        size = pc.fill_null(pc.binary_length(whole.column("text")), 0).to_numpy().astype(np.int64)
        ends = np.append(first, len(ids))
        for a, b in slices(np.add.reduceat(size, first), batch_bytes):
            yield _assemble(whole.slice(ends[a], ends[b] - ends[a]), learned)

    rows = turns.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(-(2**63))).alias("conv_id"), "turn", "role", "text")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.drop("turn").mapInArrow(assemble, _SCHEMA)


def _digest(conv_id: int, formatted: str, starts: list[int], ends: list[int]) -> tuple:
    turns = read_turns(formatted)
    said = "".join(f"{role}\n{text}\n" for role, text in turns)
    learned = "".join(unescape(formatted[start:end]) for start, end in zip(starts, ends, strict=True))
    digest = lambda text: sha256(text.encode()).hexdigest()
    return conv_id, len(turns), digest(said), len(learned), digest(learned), len(formatted)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and learned texts, read back from the formatted texts."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_digest(*row) for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)]
            yield pa.RecordBatch.from_pydict({name: [row[i] for row in rows] for i, name in enumerate(names)}, pa.schema(types))

    kinds = {"turns_sha256": "string", "loss_sha256": "string"}
    types = [(name, pa.string() if name in kinds else pa.int64()) for name in names]
    schema = ", ".join(f"{name} {kinds.get(name, 'long')}" for name in names)
    return format_conversations(turns).mapInArrow(digests, schema)
