"""Suffix-array deduplication: removal of every byte inside a long string that stands earlier, too.

A string of `LENGTH` bytes (a window) is repeated if it also starts in a smaller document, or earlier
in its own. Comparing all windows of a corpus would move each byte many times, so the work narrows:

1. Each window picks the smallest hash of its 32-byte strings, its anchor. Equal windows pick the
   same one, so only documents that share an anchor can share a window. Neighbouring windows with one
   anchor form a segment, which travels as two hashes.
2. The segments of an anchor meet in one task. One that is not the first with its content is repeated
   as a whole. If an anchor has one content only, the first is new. What is left are first segments
   whose anchor also stands in other surroundings: the edges of shared passages.
3. The texts of these few meet by anchor in shards. A suffix array and common prefixes of each shard
   group equal windows; all but a group's first are repeated.
4. An anchor in very many surroundings is spread over shards. Their sorted windows are then merged by
   binary search.

The texts are shuffled once, by document, and read again from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.llm.common import mixed, random_words, table
from changewatch.llm.suffixes import common_prefixes, suffix_order

LENGTH = 100
_GRAM = 32
_PIECE = 1 << 17
_PLACE_BITS = np.uint64(20)
#: An anchor with more different segments than this in one batch, or in all, is spread over shards.
HOT_IN_BATCH = 64
HOT = 8_192
SHARDS = 64
#: Text in one suffix array, about.
_SHARD_BYTES = 2_000_000

_CODES = random_words(21, 256)
_STEPS = random_words(22, 5)
_PARTS = random_words(23, 8)

_NO_ID = -(2**63)
_REPEATED, _OPEN, _SPREAD, _MARK = 1, 2, 3, 4


def _slide(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each `width` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def _segments(data: np.ndarray, breaks: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first window and number of windows of each segment.

    `breaks` are the ends of the texts in `data`; windows never cross them.
    """
    grams = _CODES[data]
    span = 1
    for step in _STEPS:
        after = grams[span:]
        grams = grams[:-span] * step
        grams += after
        span *= 2
    grams = mixed(grams)
    low = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    keyed = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_slide(keyed, length - _GRAM + 1) & low).astype(np.int64)
    cut = np.r_[True, anchor[1:] != anchor[:-1]]
    inside = breaks[breaks < len(anchor)]
    cut[inside] = True  # a text's first window
    last = np.maximum(breaks - length + 1, 0)
    cut[last[last < len(anchor)]] = True  # the first one that would cross its end
    start = np.flatnonzero(cut)
    count = np.diff(np.append(start, len(anchor)))
    text = np.searchsorted(breaks, start, "right")
    valid = start + length <= breaks[text]
    start, count = start[valid], count[valid]
    end = start + count - 1 + length - _GRAM
    content = count.astype(np.uint64) * _PARTS[7]
    for k in range(-(-(2 * length - _GRAM) // _GRAM)):
        content = mixed(content + grams[np.minimum(start + k * _GRAM, end)] * _PARTS[k % 7])
    return grams[anchor[start]], content, start, count


def _document_segments(ids: np.ndarray, texts: list[bytes], length: int) -> list[np.ndarray]:
    """Columns anchor, content, doc_id, place of all segments; place holds first window and count."""
    found: list[tuple[np.ndarray, ...]] = []
    held: list[tuple[int, int, bytes]] = []

    def flush() -> None:
        data = np.frombuffer(b"".join(piece for _, _, piece in held), np.uint8)
        breaks = np.cumsum([len(piece) for _, _, piece in held])
        anchor, content, start, count = _segments(data, breaks, length)
        text = np.searchsorted(breaks, start, "right")
        at = np.array([offset for _, offset, _ in held]) - np.append(0, breaks[:-1])
        doc = np.array([ids[i] for i, _, _ in held])
        found.append((anchor.view(np.int64), content.view(np.int64), doc[text], (start + at[text]) * 256 + count))
        held.clear()

    size = 0
    for i, text in enumerate(texts):
        for offset in range(0, len(text) - length + 1, _PIECE):
            piece = text[offset : offset + _PIECE + length - 1]
            held.append((i, offset, piece))
            size += len(piece)
            if size >= _PIECE:
                flush()
                size = 0
    if held:
        flush()
    return [np.concatenate(columns) for columns in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 4


def _later(columns: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """Whether each row of a sorted table repeats the key (all but the last two columns) of an earlier place."""
    same = np.ones(len(order), bool)
    same[:1] = False
    for column in columns[:-2]:
        same[1:] &= column[order][1:] == column[order][:-1]
    first = np.flatnonzero(~same)[np.cumsum(~same) - 1] if len(order) else order
    doc, place = (column[order] for column in columns[-2:])
    return (doc != doc[first]) | (place != place[first])


def _distinct(anchor: np.ndarray, new: np.ndarray) -> np.ndarray:
    """For each row of a table sorted by anchor: how many rows of its anchor are new."""
    group = np.cumsum(np.r_[True, anchor[1:] != anchor[:-1]]) - 1 if len(anchor) else anchor
    return np.bincount(group, new)[group] if len(anchor) else anchor


_ROWS = "anchor long, content long, doc_id long, place long, kind int"
_NAMES = ["anchor", "content", "doc_id", "place", "kind"]


def _rows(*columns: np.ndarray, names: list[str] = _NAMES) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names)


def _find_segments(length: int, hot: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.not_equal(batch.column(0), _NO_ID))
            texts = [(text or "").encode("utf-8", "replace") for text in batch.column(1).to_pylist()]
            columns = _document_segments(batch.column(0).to_numpy(), texts, length)
            order = np.lexsort((columns[3], columns[2], columns[1], columns[0]))
            later = _later(columns, order)
            anchor, content, doc, place = (column[order] for column in columns)
            spread = ~later & (_distinct(anchor, ~later) > hot)
            kind = np.where(later, _REPEATED, np.where(spread, _SPREAD, 0)).astype(np.int32)
            marks = np.unique(anchor[spread])
            zeros = np.zeros(len(marks), np.int64)
            # `content` spreads what is decided; the anchor goes on with segments that stay open
            yield _rows(
                np.append(np.where(kind > 0, mixed(doc.view(np.uint64)).view(np.int64), anchor), marks),
                np.append(np.where(spread, anchor, content), zeros), np.append(doc, zeros), np.append(place, zeros),
                np.append(kind, np.full(len(marks), _MARK, np.int32)),
            )

    return find


def _whole(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    held = list(batches)
    return pa.Table.from_batches(held).combine_chunks() if held else None


def _compare_segments(hot: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _whole(batches)
        if rows is None:
            return
        columns = [rows.column(name).to_numpy() for name in _NAMES]
        kind = columns.pop()
        decided = np.isin(kind, (_REPEATED, _SPREAD))
        names = ["doc_id", "place", "anchor", "kind"]
        yield _rows(columns[2][decided], columns[3][decided], columns[1][decided], kind[decided], names=names)
        marked = np.unique(columns[0][kind == _MARK])
        columns = [column[kind == 0] for column in columns]
        order = np.lexsort((columns[3], columns[2], columns[1], columns[0]))
        later = _later(columns, order)
        anchor, _, doc, place = (column[order] for column in columns)
        different = _distinct(anchor, ~later)
        spread = np.isin(anchor, marked) | (different > hot)
        kind = np.where(later, _REPEATED, np.where(spread, _SPREAD, np.where(different > 1, _OPEN, 0))).astype(np.int32)
        told = kind > 0
        yield _rows(doc[told], place[told], anchor[told], kind[told], names=names)

    return compare


_SHARD_ROWS = "shard long, kind long, doc_id long, first long, stop long, text binary"
_SHARD_NAMES = ["shard", "kind", "doc_id", "first", "stop", "text"]


def _merged(first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of ranges as sorted separate ranges; ranges that touch become one."""
    order = np.argsort(first, kind="stable")
    first, stop = first[order], np.maximum.accumulate(stop[order]) if len(stop) else stop
    new = np.r_[True, first[1:] > stop[:-1]] if len(first) else np.empty(0, bool)
    return first[new], stop[np.append(np.flatnonzero(new)[1:] - 1, len(stop) - 1)] if len(stop) else stop


def _cut_out_open(length: int):
    """Of each document: its repeated ranges, and the texts of its open segments."""

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for doc, text, marks in zip(*(column.to_pylist() if i < 2 else column for i, column in enumerate(batch.columns[:3])), strict=True):
                marks = marks.values
                place, anchor, kind = (marks.field(i).to_numpy() for i in range(3))
                first, count = place >> 8, place & 255
                known = kind == _REPEATED
                route = int(mixed(np.array([doc], np.int64).view(np.uint64)).view(np.int64)[0])
                for a, b in zip(*_merged(first[known], first[known] + count[known] - 1 + length), strict=True):
                    out.append((route, 0, doc, a, b, None))
                data = (text or "").encode("utf-8", "replace") if not known.all() else b""
                for i in np.flatnonzero(~known):
                    a = int(first[i])
                    shard = int(anchor[i]) if kind[i] == _OPEN else int(anchor[i]) + 1 + doc % SHARDS
                    shard = (shard + 2**63) % 2**64 - 2**63
                    out.append((shard, int(kind[i]), doc, a, a + int(count[i]), data[a : a + int(count[i]) - 1 + length]))
            columns = list(zip(*out, strict=True)) or [[]] * 6
            types = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], _SHARD_NAMES)

    return cut_out


_FOUND = "window long, check long, doc_id long, first long, stop long"
_FOUND_NAMES = ["window", "check", "doc_id", "first", "stop"]


def _repeated_windows(rows: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """The windows of a shard that repeat an earlier one; of spread anchors also the new windows."""
    size = np.diff(np.frombuffer(rows.column("text").chunk(0).buffers()[1], np.int32)[: len(rows) + 1].astype(np.int64))
    data = np.frombuffer(b"".join(rows.column("text").to_pylist()), np.uint8)
    ends = np.cumsum(size)
    order, rank = suffix_order(data, length)
    row = np.searchsorted(ends, order, "right")
    # windows that cross the end of their text are none
    shared = common_prefixes(data, order, rank, length)
    run = np.cumsum(shared < length) - 1
    valid = order + length <= ends[row]
    order, row, run = order[valid], row[valid], run[valid]
    doc, first = rows.column("doc_id").to_numpy()[row], rows.column("first").to_numpy()[row] + order - (ends - size)[row]
    by = np.lexsort((first, doc, run))
    later = _later([run, doc, first], by)
    spread = (rows.column("kind").to_numpy()[row] == _SPREAD)[by]
    doc, first, order = doc[by], first[by], order[by]
    repeated_doc, repeated_first = doc[later], first[later]
    by = np.lexsort((repeated_first, repeated_doc))
    repeated_doc, repeated_first = repeated_doc[by], repeated_first[by]
    new = np.r_[True, (repeated_doc[1:] != repeated_doc[:-1]) | (repeated_first[1:] > repeated_first[:-1] + 1)] if len(by) else np.empty(0, bool)
    stop = repeated_first[np.append(np.flatnonzero(new)[1:] - 1, len(by) - 1)] + length if len(by) else repeated_first
    some = repeated_doc[new]
    yield _rows(mixed(some.view(np.uint64)).view(np.int64), np.zeros(len(some), np.int64), some, repeated_first[new], stop, names=_FOUND_NAMES)
    fresh = spread & ~later
    if fresh.any():
        # two hashes of the window's bytes, from the hashes of its 32-byte strings
        grams, span = _CODES[data], 1
        for step in _STEPS:
            grams = grams[:-span] * step + grams[span:]
            span *= 2
        at, keys = order[fresh], np.zeros((2, int(fresh.sum())), np.uint64)
        for k, offset in enumerate([*range(0, length - _GRAM, _GRAM), length - _GRAM]):
            keys[0] = mixed(keys[0] + grams[at + offset] * _PARTS[k % 8])
            keys[1] = mixed(keys[1] ^ grams[at + offset] * _PARTS[(k + 3) % 8])
        yield _rows(keys[0].view(np.int64), keys[1].view(np.int64) | 1, doc[fresh], first[fresh], first[fresh] + length, names=_FOUND_NAMES)


def _resolve(length: int):
    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:  # sorted by shard, known ranges apart
            rows = pa.Table.from_batches([batch])
            known = rows.filter(pc.is_null(rows.column("text")))
            if len(known):
                columns = [known.column(name).to_numpy() for name in ("shard", "kind", "doc_id", "first", "stop")]
                yield _rows(*columns, names=_FOUND_NAMES)
            rows = rows.filter(pc.is_valid(rows.column("text")))
            shard = rows.column("shard").to_numpy()
            edges = [0, *(np.flatnonzero(shard[1:] != shard[:-1]) + 1).tolist(), len(rows)] if len(rows) else []
            for a, b in zip(edges, edges[1:], strict=False):
                if size > _SHARD_BYTES and shard[a] != last:
                    yield from _repeated_windows(pa.concat_tables(held).combine_chunks(), length)
                    held, size = [], 0
                held.append(rows.slice(a, b - a))
                size += sum(map(len, held[-1].column("text").to_pylist()))
                last = shard[a]
        if held:
            yield from _repeated_windows(pa.concat_tables(held).combine_chunks(), length)

    return resolve


def _merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges found so far, and the windows of spread anchors that another shard holds earlier."""
    names = ["doc_id", "first", "stop"]
    rows = _whole(batches)
    if rows is None:
        return
    window, check, doc, first, stop = (rows.column(name).to_numpy() for name in _FOUND_NAMES)
    known = check == 0
    yield _rows(doc[known], first[known], stop[known], names=names)
    columns = [column[~known] for column in (window, check, doc, first)]
    order = np.lexsort(columns[::-1])
    keys = columns[0][order]
    # the earliest holder of each window, found by binary search in the merged order
    earliest = np.searchsorted(keys, keys)
    later = _later(columns, order) & (earliest < np.arange(len(keys)))
    doc, first = columns[2][order][later], columns[3][order][later]
    yield _rows(doc, first, first + (stop[~known] - columns[3])[order][later], names=names)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, text, ranges in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            data = (text or "").encode("utf-8", "replace")
            first, stop = [], []
            if ranges.is_valid:
                first, stop = _merged(*(ranges.values.field(i).to_numpy() for i in range(2)))
            kept, at = [], 0
            for a, b in zip(first, stop, strict=True):
                kept.append(data[at:a])
                at = b
            rest = b"".join([*kept, data[at:]])
            out.append((doc, len(data), len(data) - len(rest), len(first), rest))
        types = [pa.int64()] * 4 + [pa.binary()]
        columns = list(zip(*out, strict=True)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        )


def _texts(documents: DataFrame) -> DataFrame:
    """All steps read these rows, so that Spark shuffles the texts only once.

    For that no step may filter them or leave a column out, so null gets a number of its own, and `facts`, which
    holds whether the text is null and then all other columns, goes through every step.
    """
    others = [F.col(name).alias(f"_{i}") for i, name in enumerate(_others(documents))]
    facts = F.struct(F.col("text").isNull().alias("no_text"), *others).alias("facts")
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text", facts).repartition("doc_id")


def _others(documents: DataFrame) -> list[str]:
    return [name for name in documents.columns if name not in ("doc_id", "text")]


def _repeated_ranges(texts: DataFrame, length: int, hot_in_batch: int, hot: int) -> DataFrame:
    """The ranges of bytes to remove from each document that has any: doc_id, ranges."""
    if not 2 * _GRAM <= length <= 5 * _GRAM:
        raise ValueError(f"length must be {2 * _GRAM} to {5 * _GRAM}")
    segments = texts.mapInArrow(_find_segments(length, hot_in_batch), _ROWS)
    compared = segments.repartition("anchor").mapInArrow(_compare_segments(hot), "doc_id long, place long, anchor long, kind int")
    marks = compared.groupBy("doc_id").agg(F.collect_list(F.struct("place", "anchor", "kind")).alias("marks"))
    cut_out = texts.join(marks, "doc_id").select("doc_id", "text", "marks", "facts").mapInArrow(_cut_out_open(length), _SHARD_ROWS)
    found = cut_out.repartition("shard").sortWithinPartitions("shard").mapInArrow(_resolve(length), _FOUND)
    merged = found.repartition("window").mapInArrow(_merge_shards, "doc_id long, first long, stop long")
    return merged.groupBy("doc_id").agg(F.collect_list(F.struct("first", "stop")).alias("ranges"))


def remove_repeats(documents: DataFrame, length: int = LENGTH, hot_in_batch: int = HOT_IN_BATCH, hot: int = HOT) -> DataFrame:
    """Each document (doc_id, text) without the bytes of strings of `length` bytes that start earlier.

    Returns doc_id, n_bytes, n_removed, n_spans (separate removed ranges) and kept (binary: the other
    bytes, which may cut a character). Strings are judged on the input, whatever else is removed, and
    never cross documents. A null text is empty. Rows with equal doc_id count as one document given
    more than once; rows with a null doc_id stay whole and repeat nothing. `length` is 64 to 160.
    """
    texts = _texts(documents.select("doc_id", "text"))
    ranges = _repeated_ranges(texts, length, hot_in_batch, hot)
    rows = texts.join(ranges, "doc_id", "left").select("doc_id", "text", "ranges", "facts")
    rows = rows.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return rows.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """`documents` with all their columns, their text as `remove_repeats` leaves it, and n_chars to match.

    Cut characters go as well. Documents of which nothing is left are dropped; those that were empty or null stay
    so. Each row with the same doc_id keeps its own columns.
    """
    texts = _texts(documents)
    rows = texts.join(_repeated_ranges(texts, length, HOT_IN_BATCH, HOT), "doc_id", "left").select("doc_id", "text", "ranges", "facts")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = next(_remove(iter([batch])))
            kept = pa.array([data.decode("utf-8", "ignore") for data in found.column("kept").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), kept, found.column("n_removed"), batch.column(3)], ["doc_id", "text", "n_removed", "facts"])

    cleaned = rows.mapInArrow(clean, f"doc_id long, text string, n_removed long, facts {dict(rows.dtypes)['facts']}")
    cleaned = cleaned.where(f"doc_id <> {_NO_ID} and (n_removed = 0 or text <> '')")
    chosen = {name: F.col(f"facts._{i}") for i, name in enumerate(_others(documents))}
    chosen["doc_id"] = F.col("doc_id").cast(documents.schema["doc_id"].dataType)
    chosen["text"] = F.when(~F.col("facts.no_text"), F.col("text"))
    if "n_chars" in chosen:
        chosen["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(chosen["n_chars"]).cast(documents.schema["n_chars"].dataType)
    return cleaned.select(*(chosen[name].alias(name) for name in documents.columns)).union(documents.where("doc_id is null"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    kept = remove_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
