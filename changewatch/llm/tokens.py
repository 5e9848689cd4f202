"""Token counts by a finite-state transducer compiled from a SentencePiece BPE model.

The last token of a prefix's encoding decides how many tokens it has: the rest is encoded like the
shorter prefix. So a text can be read character by character. A state holds, for each ending that may
still grow into a longer token, which token stands before it and how many tokens the text had there;
each transition carries the change of the token count. States and transitions are compiled when a text
first needs them.

Texts are cut into chunks that all advance together in numpy. A chunk maps the state it is entered in to
the one it is left in. It starts in the state reached by reading a few characters before it. Where the
previous chunk ends in another state, a scan composes the maps of the chunks from there on to find the
right ones. Maps are worked out for the states that occur, and once for chunks with the same characters,
so long repetitions take no longer than other texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.llm.common import slices, table

SPACE = "▁"
#: Longest input of a usual model, in tokens.
LIMIT = 4_096
_CHUNK, _LEAD = 256, 24
_MOST_STATES = 1_500_000
_ANY = "\x00"  # stands for a character that no token holds


class Transducer:
    """Compiled transitions: (state, symbol) to the next state and the change of the token count."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.growing = {piece[:k] for piece in scores for k in range(1, len(piece))}
        letters = sorted({letter for piece in scores for letter in piece})
        # symbols 0 to 3: any other character of 1 to 4 bytes
        self.letters = [_ANY] * 4 + letters
        self.bytes = [1, 2, 3, 4] + [len(letter.encode()) for letter in letters]
        codes = np.arange(0x110000)
        self.symbol = ((codes >= 0x80).astype(np.uint16) + (codes >= 0x800) + (codes >= 0x10000)).astype(np.uint16)
        self.symbol[[ord(letter) for letter in letters]] = np.arange(4, len(self.letters))
        self.symbol[32] = self.symbol[ord(SPACE)]
        self.joins: dict[tuple[str, str], bool] = {}
        self.reset()

    def reset(self) -> None:
        start = (("", "", 0),)
        self.states, self.known = [start], {start: 0}
        self._room(1 << 18)

    def _room(self, size: int, keys: np.ndarray | None = None, values: np.ndarray | None = None) -> None:
        self.keys, self.values, self.used = np.full(size, -1, np.int64), np.zeros(size, np.int64), 0
        if keys is not None:
            self._store(keys, values)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        scrambled = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (scrambled >> np.uint64(65 - len(self.keys).bit_length())).astype(np.int64)

    def _store(self, keys: np.ndarray, values: np.ndarray) -> None:
        if (self.used + len(keys)) * 4 > len(self.keys):
            full = self.keys >= 0
            keys, values = np.append(self.keys[full], keys), np.append(self.values[full], values)
            self._room(max(1 << (4 * len(keys)).bit_length(), 2 * len(self.keys)), keys, values)
            return
        self.used += len(keys)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] < 0
            self.keys[slot[free]], self.values[slot[free]] = keys[free], values[free]
            left = self.keys[slot] != keys
            keys, values, slot = keys[left], values[left], (slot[left] + 1) % len(self.keys)

    def _encode(self, text: str) -> list[str]:
        """The model's merges, best score first, leftmost of equals."""
        parts = list(text)
        while True:
            merges = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.scores]
            if not merges:
                return parts
            at = min(merges)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _joined(self, before: str, token: str) -> bool:
        """Whether the two stay apart as these tokens."""
        if before in ("", _ANY) or token == _ANY:
            return True
        key = (before, token)
        if key not in self.joins:
            self.joins[key] = self._encode(before + token) == [before, token]
        return self.joins[key]

    def _compile(self, key: int) -> int:
        state, symbol = divmod(key, len(self.letters))
        letter = self.letters[symbol]
        for ending, before, count in self.states[state]:  # longest first
            token = ending + letter
            if (not ending or token in self.scores) and self._joined(before, token):
                break
        change = count + (1 if token in self.scores else self.bytes[symbol])
        after = tuple((e + letter, b, c - change) for e, b, c in self.states[state] if e + letter in self.growing)
        after = (*after, ("", token, 0))
        number = self.known.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        return number * 64 + change + 32

    def step(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slot = self._slot(keys)
        found, values = self.keys[slot], self.values[slot]
        left = np.flatnonzero(found != keys)
        missing = []
        while len(left):
            empty = found[left] < 0
            missing.append(left[empty])
            left = left[~empty]
            slot[left] = (slot[left] + 1) % len(self.keys)
            found[left], values[left] = self.keys[slot[left]], self.values[slot[left]]
            left = left[found[left] != keys[left]]
        if missing and len(new := np.concatenate(missing)):
            needed, which = np.unique(keys[new], return_inverse=True)
            made = np.array([self._compile(key) for key in needed.tolist()], np.int64)
            self._store(needed, made)
            values[new] = made[which]
        return values >> 6, (values & 63) - 32

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text, which the model reads with a space before it."""
        filled = [i for i, text in enumerate(texts) if text]
        counts = np.zeros(len(texts), np.int64)
        if not filled:
            return counts
        if len(self.states) > _MOST_STATES:
            self.reset()
        # a line end stands between texts; as no token holds it, nothing is joined across it
        joined = "".join(f"\n{SPACE}{texts[i]}" for i in filled)
        symbols = self.symbol[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.int64)
        first = np.cumsum([0, *(len(texts[i]) + 2 for i in filled[:-1])])
        changes = np.zeros(len(symbols), np.int8)
        starts = np.arange(0, len(symbols), _CHUNK)
        # what no token holds, and the first space after other characters, lead to one state from all others
        space = symbols == self.symbol[32]
        fixed = (symbols < 4) | (space & ~np.r_[False, space[:-1]])
        follows = np.where(fixed, 0, len(self.letters))
        last = np.maximum.accumulate(np.where(fixed, np.arange(len(symbols)), 0))
        lead = np.maximum(last[np.maximum(starts - 1, 0)], np.maximum(starts - _LEAD, 0))
        entered = self._run(symbols, follows, lead, starts, np.zeros(len(starts), np.int64), None)
        left = self._run_whole(symbols, follows, entered, changes)
        right = self._scan(symbols, follows, starts, entered, left)
        if len(wrong := np.flatnonzero(right != entered)):
            self._run(symbols, follows, starts[wrong], starts[wrong] + _CHUNK, right[wrong], changes)
        counts[filled] = np.add.reduceat(changes, first, dtype=np.int64) - 1
        return counts

    def _scan(self, symbols: np.ndarray, follows: np.ndarray, starts: np.ndarray, entered: np.ndarray, left: np.ndarray) -> np.ndarray:
        """The state in which each chunk is really entered, given a guess and the state that each guess leads to."""
        breaks = (np.flatnonzero(entered[1:] != left[:-1]) + 1).tolist()
        guessed, ends = entered.tolist(), left.tolist()
        maps: dict[tuple[bytes, int], int] = {}
        contents: dict[int, bytes] = {}
        while True:
            right, unknown, scanned = guessed.copy(), {}, 0
            for chunk in breaks:
                if chunk <= scanned:
                    continue
                state = ends[chunk - 1]
                while chunk < len(guessed) and state != guessed[chunk]:
                    right[chunk] = state
                    if chunk not in contents:
                        part = slice(starts[chunk], starts[chunk] + _CHUNK)
                        contents[chunk] = symbols[part].astype(np.uint16).tobytes() + bytes([int(follows[starts[chunk]] > 0)])
                    key = (contents[chunk], state)
                    if key not in maps:
                        unknown.setdefault(key, chunk)
                    state = maps.get(key, ends[chunk])
                    chunk += 1
                scanned = chunk
            if not unknown:
                return np.array(right, np.int64)
            at = starts[list(unknown.values())]
            after = self._run(symbols, follows, at, at + _CHUNK, np.array([state for _, state in unknown], np.int64), None)
            maps.update(zip(unknown, after.tolist(), strict=True))

    def _run_whole(self, symbols: np.ndarray, follows: np.ndarray, state: np.ndarray, changes: np.ndarray) -> np.ndarray:
        """As `_run` over all chunks from end to end: place k of every chunk is one row."""
        rows = [np.append(x, np.zeros(-len(x) % _CHUNK, x.dtype)).reshape(-1, _CHUNK).T.copy() for x in (symbols, follows)]
        changed = np.empty(rows[0].shape, np.int8)
        for k, (symbol, follow) in enumerate(zip(*rows, strict=True)):
            state, changed[k] = self.step(state * follow + symbol)
        changes[:] = changed.T.ravel()[: len(changes)]
        return state

    def _run(self, symbols: np.ndarray, follows: np.ndarray, at: np.ndarray, stop: np.ndarray, state: np.ndarray, changes: np.ndarray | None) -> np.ndarray:
        stop, state, at = np.minimum(stop, len(symbols)), state.copy(), at.copy()
        steps = int((stop - at).max())
        for _ in range(steps):
            going = slice(None) if (at < stop).all() else np.flatnonzero(at < stop)
            state[going], change = self.step(state[going] * follows[at[going]] + symbols[at[going]])
            if changes is not None:
                changes[at[going]] = change
            at[going] += 1
        return state


_compiled: dict[int, Transducer] = {}


def read_model(path: str) -> dict[str, float]:
    """Text and score of the ordinary tokens of a SentencePiece BPE model with byte fallback.

    The model has to take texts as they are: no normalisation, spaces kept, one space put in front.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules, trained = model.normalizer_spec, model.trainer_spec
    if trained.model_type != trained.BPE or not trained.byte_fallback or trained.treat_whitespace_as_suffix:
        raise ValueError(f"{path} is no BPE model with byte fallback")
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError(f"{path} changes texts before it splits them")
    return {piece.piece: piece.score for piece in model.pieces if piece.type == piece.NORMAL}


def count_tokens(documents: DataFrame, scores: dict[str, float], limit: int = LIMIT) -> DataFrame:
    """Tokens of each document (doc_id, text): doc_id, n_bytes, n_tokens and over_limit, one row per input row.

    Counts are those of the model's own library without special tokens. A null text is empty and has none.
    """
    key = hash(tuple(scores.items()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _compiled.get(key) or _compiled.setdefault(key, Transducer(scores))
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            counts = [transducer.count(texts[a:b]) for a, b in slices(np.array([len(text) + 2 for text in texts]), 4_000_000)]
            tokens = np.concatenate(counts) if counts else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Token count of every document, by the model file given or the one in the folder TOKENIZER_DIR."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(table(spark, folder, "documents"), read_model(path))
