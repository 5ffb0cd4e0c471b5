"""SentencePiece encoding and decoding by an Aho-Corasick automaton that drives a Viterbi search.

One pass over the text moves the automaton byte by byte.  At each position the
output links lead through all pieces that end there, and each may improve the
best score of the text so far.  Units (a run of spaces and the word after it)
are segmented once per batch, all distinct ones at the same time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import BYTE_VALUES, range_hashes, text_slices

SPACE = "▁"


def load_pieces(model_file: str) -> dict:
    """Bytes and score of every piece of a SentencePiece model with byte fallback.

    The model's space symbol becomes an ordinary space, so that a text's own
    symbol of that kind is spelled in bytes and survives decoding.  Scores of a
    byte-pair model are merge ranks; they are turned into log-probabilities by
    Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts, scores, spelled = [], [], np.zeros(256, dtype=np.int64)
    for k in range(model.get_piece_size()):
        piece = model.id_to_piece(k)
        if model.is_byte(k):
            spelled[int(piece[3:-1], 16)] = k
            texts.append(bytes([int(piece[3:-1], 16)]))
        else:
            texts.append(b"" if model.is_control(k) or model.is_unknown(k) else piece.replace(SPACE, " ").encode())
        scores.append(model.get_score(k))
    scores = np.array(scores)
    if np.array_equal(scores, np.round(scores)):
        scores = -np.log(2.0 - scores)
    return {"texts": texts, "scores": scores, "spelled": spelled}


class Automaton:
    """Transitions, and per state the longest piece that ends there and the state of the next shorter one."""

    def __init__(self, pieces: dict):
        texts, spelled = pieces["texts"], set(pieces["spelled"].tolist())
        self.sizes = np.array([len(t) for t in texts])
        self.scores = np.array(pieces["scores"], dtype=np.float64)
        self.scores[pieces["spelled"]] = self.scores.min() - 10
        children: list[dict[int, int]] = [{}]
        piece = [-1]
        for k in sorted(range(len(texts)), key=lambda k: k in spelled):
            state = 0
            for byte in texts[k]:
                if byte not in children[state]:
                    children[state][byte] = len(children)
                    children.append({})
                    piece.append(-1)
                state = children[state][byte]
            if state and piece[state] < 0:
                piece[state] = k
            if b" " in texts[k].lstrip(b" "):
                raise ValueError("pieces with a space after other characters are not supported")
        self.move = np.zeros((len(children), 256), dtype=np.int32)
        self.piece = np.array(piece)
        self.link = np.zeros(len(children), dtype=np.int32)
        fail, queue = np.zeros(len(children), dtype=np.int32), [0]
        for state in queue:
            if state:
                self.move[state] = self.move[fail[state]]
                self.link[state] = fail[state] if piece[fail[state]] >= 0 else self.link[fail[state]]
            for byte, child in children[state].items():
                fail[child] = self.move[state, byte] if state else 0
                self.move[state, byte] = child
                queue.append(child)

    def segment(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best-scoring pieces of each run of bytes, end to end, and the bounds of the runs."""
        order = np.argsort(starts - ends, kind="stable")
        starts, sizes = starts[order], (ends - starts)[order]
        base = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
        best = np.full(int((sizes + 1).sum()), -np.inf)
        last = np.zeros(len(best), dtype=np.int32)
        best[base] = 0
        state = np.zeros(len(starts), dtype=np.int32)
        for step in range(int(sizes.max(initial=0))):
            active = int(np.searchsorted(-sizes, -step, side="left"))
            state = self.move[state[:active], data[starts[:active] + step]]
            at = base[:active] + step + 1
            here = np.where(self.piece[state] >= 0, state, self.link[state])
            while len(here):
                on = here > 0
                here, at = here[on], at[on]
                piece = self.piece[here]
                score = best[at - self.sizes[piece]] + self.scores[piece]
                better = score > best[at]
                best[at[better]], last[at[better]] = score[better], piece[better]
                here = self.link[here]
        unit, at = np.arange(len(starts)), base + sizes
        found = []
        while len(unit):
            on = at > base[unit]
            unit, at = unit[on], at[on]
            found.append((unit, last[at]))
            at = at - self.sizes[last[at]]
        units = np.concatenate([order[u] for u, _ in found[::-1]]) if found else np.zeros(0, dtype=np.int64)
        pieces = np.concatenate([p for _, p in found[::-1]]) if found else np.zeros(0, dtype=np.int32)
        by_unit = np.argsort(units, kind="stable")
        return pieces[by_unit], np.concatenate([[0], np.cumsum(np.bincount(units, minlength=len(order)))])


def gather(values: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen runs ``values[bounds[c]:bounds[c + 1]]``, end to end, and their bounds."""
    sizes = np.diff(bounds)[chosen]
    out = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(out[-1]) + np.repeat(bounds[chosen] - out[:-1], sizes)], out


def encode_rows(automaton: Automaton, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of each row, end to end, and the bounds of the rows.  A space is put before every row with text."""
    filled = np.flatnonzero(np.diff(at))
    data = np.insert(data, at[filled], 32)
    at = at + np.concatenate([[0], np.cumsum(np.diff(at) > 0)])
    space = data == 32
    first = space.copy()
    first[1:] &= ~space[:-1]
    first[at[:-1][np.diff(at) > 0]] = True
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(data))[:len(starts)]
    _, one, unit = np.unique(range_hashes(BYTE_VALUES[data], starts, ends), return_index=True, return_inverse=True)
    pieces, bounds = automaton.segment(data, starts[one], ends[one])
    found, cuts = gather(pieces, bounds, unit)
    return found, cuts[np.searchsorted(starts, at)]


def encode(docs: DataFrame, pieces: dict) -> DataFrame:
    """All columns of ``docs`` but ``text``, and ``pieces``: the ids of the best-scoring pieces of each text.

    A column ``pieces`` that ``docs`` already has is replaced.  Null and empty texts have no
    pieces.  Characters without a piece are spelled in bytes, so every text
    can be decoded.  Equal texts have equal pieces.
    """
    others = [f for f in docs.schema if f.name not in ("text", "pieces")]
    names = [f.name for f in others]
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(shared.value)
        for part, data, at in text_slices(batches):
            found, bounds = encode_rows(automaton, data, at)
            yield pa.RecordBatch.from_arrays([part.column(n) for n in names] + [pa.ListArray.from_arrays(
                pa.array(bounds.astype(np.int32)), pa.array(found.astype(np.int32)))], [*names, "pieces"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    return docs.select(*names, "text").mapInArrow(run, f"{schema}pieces array<int>")


def decode(rows: DataFrame, pieces: dict) -> DataFrame:
    """All columns of ``rows`` and ``decoded`` (replaced if there), the text that ``pieces`` spells; null or no pieces give an empty text."""
    rows = rows.drop("decoded")
    names = rows.columns
    shared = rows.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = shared.value["texts"]
        flat = np.frombuffer(b"".join(texts), dtype=np.uint8)
        cuts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                lists = part.column("pieces")
                ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                data, bounds = gather(flat, cuts, lists.flatten().to_numpy(zero_copy_only=False))
                at = bounds[np.concatenate([[0], ends]).astype(np.int64)]
                data = np.delete(data, at[:-1][np.diff(at) > 0])
                at = at - np.concatenate([[0], np.cumsum(np.diff(at) > 0)])
                yield pa.RecordBatch.from_arrays([part.column(n) for n in names] + [pa.StringArray.from_buffers(
                    part.num_rows, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data))], [*names, "decoded"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema)
    return rows.mapInArrow(run, f"{schema}decoded string")
