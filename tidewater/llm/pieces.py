"""SentencePiece encoding and decoding over a suffix array.

White space only ever begins a piece, so a text is a row of independent chunks, and each
distinct chunk of a batch is encoded once:

1. the distinct chunks lie end to end in one buffer, and its suffixes are sorted as deep
   as the longest piece;
2. binary search finds the range of suffixes that begin with each piece: these are the
   edges of the lattice;
3. edges are sorted by where they end and relaxed in that order.  A byte-pair vocabulary
   has exactly one edge per place that merging could leave there: the one that fits the
   best edge before it.  Two neighbours fit if, while either was being merged, no pair
   across their border had come first.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.buffers import Stretches, add_text_columns, list_column, text_bytes, word_spans

MODEL_FILE = "piece_bpe_32k.model"
SLICE_BYTES = 1 << 20
"""Text encoded at once; larger slices repeat more of their chunks."""
_NEVER = 1 << 40


class PieceModel:
    """The tables of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, serialized: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        texts = {i: model.id_to_piece(i).replace("▁", " ") for i in plain}
        if any(" " in t.lstrip(" ") for t in texts.values()):
            raise ValueError("a piece holds white space after other text")
        ids = {t: i for i, t in texts.items()}
        self.scores = {i: model.get_score(i) for i in plain}
        order = sorted(plain, key=lambda i: (-self.scores[i], i))
        self.rank = np.full(size, _NEVER)
        self.rank[order] = np.arange(len(order))
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        pairs = {}
        for i, text in texts.items():
            for cut in range(1, len(text)):
                a, b = ids.get(text[:cut]), ids.get(text[cut:])
                if a is not None and b is not None:
                    pairs[a * size + b] = i
        for i in order:
            if len(texts[i]) > 1:
                self.left[i], self.right[i] = self._last_merge(texts[i], ids)
        self.size = size
        self.pair_keys = np.array(sorted(pairs))
        self.pair_ranks = self.rank[[pairs[k] for k in self.pair_keys]]
        self.pieces = np.array([texts[i].encode() for i in sorted(texts, key=lambda i: texts[i].encode())])
        self.piece_ids = np.array([ids[p.decode()] for p in self.pieces])
        self.depth = self.pieces.dtype.itemsize
        raw = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else texts.get(i, "").encode() for i in range(size)]
        self.bytes_at = np.concatenate([[0], np.cumsum([len(x) for x in raw])])
        self.bytes = np.frombuffer(b"".join(raw), np.uint8)

    def _last_merge(self, text: str, ids: dict[str, int]) -> tuple[int, int]:
        """The two parts that merging joins last, or -1 if it never reaches the whole piece."""
        parts, last = list(text), (-1, -1)
        while len(parts) > 1:
            best = max(((self.scores[ids[a + b]], -k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in ids), default=None)
            if best is None:
                return -1, -1
            k = -best[1]
            last = ids.get(parts[k], -1), ids.get(parts[k + 1], -1)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return last

    def fits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of neighbours apart.

        Takes both pieces back merge by merge, the later merge first, and looks for a pair
        across the border that would have merged before that.  Of equal merges, the left
        one comes first.  Unknown characters (-1) never merge.
        """
        good = np.ones(len(a), bool)
        rows = np.flatnonzero((a >= 0) & (b >= 0))
        a, b = a[rows], b[rows]
        a_until, b_until = np.full(len(rows), _NEVER), np.full(len(rows), _NEVER)
        while len(rows):
            key = a * self.size + b
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            merged = np.where(self.pair_keys[at] == key, self.pair_ranks[at], _NEVER)
            bad = (merged < a_until) & (merged <= b_until) & (merged < _NEVER)
            good[rows[bad]] = False
            a_made, b_made = np.where(self.left[a] >= 0, self.rank[a], -1), np.where(self.left[b] >= 0, self.rank[b], -1)
            more = ~bad & ((a_made >= 0) | (b_made >= 0))
            undo_b = b_made >= a_made
            a_until, a = np.where(undo_b, a_until, a_made), np.where(undo_b, a, self.right[a])
            b_until, b = np.where(undo_b, b_made, b_until), np.where(undo_b, self.left[b], b)
            rows, a, b, a_until, b_until = (x[more] for x in (rows, a, b, a_until, b_until))
        return good


@lru_cache(maxsize=1)
def _model(serialized: bytes) -> PieceModel:
    return PieceModel(serialized)


def _suffix_order(digits: np.ndarray, lead: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes at ``lead`` by their first ``depth`` bytes, eight at a time.

    ``digits`` holds the eight bytes at each place as a number.  Only suffixes that still
    tie go on to the next eight.
    """
    order = np.argsort(digits[lead])
    group = np.zeros(len(lead), np.int64)
    group[1:] = np.cumsum(np.diff(digits[lead[order]]) != 0)
    rows = np.arange(len(lead))
    for deep in range(8, depth, 8):
        tied = np.zeros(len(rows) + 1, bool)
        tied[1:-1] = group[1:] == group[:-1]
        rows = rows[tied[1:] | tied[:-1]]
        group = group[tied[1:] | tied[:-1]]
        if not len(rows):
            break
        digit = digits[np.minimum(lead[order[rows]] + deep, len(digits) - 1)]
        within = np.lexsort((digit, group))
        order[rows] = order[rows][within]
        digit = digit[within]
        group = np.concatenate([[0], np.cumsum((np.diff(group) != 0) | (np.diff(digit) != 0))])
    return order


def _edges(data: np.ndarray, bounds: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and piece of every occurrence of a piece inside a chunk."""
    padded = np.concatenate([data, np.zeros(model.depth + 8, np.uint8)])
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    windows = np.lib.stride_tricks.sliding_window_view(padded, 8)
    lead = lead[_suffix_order(np.ascontiguousarray(windows).view(">u8")[:, 0].astype(np.uint64), lead, model.depth)]
    suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, model.depth)[lead]).view(f"S{model.depth}")[:, 0]
    lengths = np.char.str_len(model.pieces)
    first = np.searchsorted(suffixes, model.pieces)
    after = model.pieces.view(np.uint8).reshape(len(model.pieces), -1).copy()
    after[np.arange(model.depth) >= lengths[:, None]] = 255
    last = np.searchsorted(suffixes, after.view(f"S{model.depth}")[:, 0], side="right")
    found = last - first
    piece = np.repeat(np.arange(len(found)), found)
    begin = lead[np.repeat(first - np.cumsum(found) + found, found) + np.arange(found.sum())]
    end = begin + lengths[piece]
    inside = end <= np.repeat(bounds[1:], np.diff(bounds))[begin]
    return begin[inside], end[inside], model.piece_ids[piece[inside]]


def encode_chunks(data: np.ndarray, bounds: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of chunks that lie end to end between ``bounds``, and their number per chunk."""
    begin, end, piece = _edges(data, bounds, model)
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    size = np.zeros(len(data), np.int64)
    size[lead] = np.diff(np.append(lead, len(data)))
    alone = np.zeros(len(data), bool)
    alone[begin[end - begin == size[begin]]] = True
    unknown = lead[~alone[lead]]
    begin = np.concatenate([begin, unknown])
    end = np.concatenate([end, unknown + size[unknown]])
    piece = np.concatenate([piece, np.full(len(unknown), -1)])

    start = np.repeat(bounds[:-1], np.diff(bounds))[begin]
    order = np.argsort(end - start, kind="stable")
    begin, end, piece, start = begin[order], end[order], piece[order], start[order]
    best, back = np.full(len(data) + 1, -2), np.zeros(len(data) + 1, np.int64)
    steps = np.flatnonzero(np.diff(end - start, prepend=-1))
    for i, j in zip(steps, np.append(steps[1:], len(end)), strict=True):
        b, p = begin[i:j], piece[i:j]
        before = best[b]
        good = b == start[i:j]
        rest = np.flatnonzero(~good & (before != -2))
        good[rest] = model.fits(before[rest], p[rest])
        best[end[i:j][good]], back[end[i:j][good]] = p[good], b[good]

    at, chunk = bounds[1:].copy(), np.arange(len(bounds) - 1)
    ends, owners = [], []
    while len(at):
        ends.append(at)
        owners.append(chunk)
        at = back[at]
        more = at > bounds[chunk]
        at, chunk = at[more], chunk[more]
    ends, owners = np.concatenate(ends), np.concatenate(owners)
    order = np.lexsort((ends, owners))
    ends, owners = ends[order], owners[order]
    ids, width = best[ends], np.where(best[ends] == -1, ends - back[ends], 1)
    of = np.repeat(np.arange(len(ends)), width)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(width) - width, width)
    ids = np.where(ids[of] == -1, model.byte_ids[data[np.minimum(back[ends][of] + nth, len(data) - 1)]], ids[of])
    return ids.astype(np.int32), np.bincount(owners[of], minlength=len(bounds) - 1)


def encode_texts(texts: pa.Array, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and their number per text."""
    filled = texts.fill_null("") if texts.null_count else texts
    spaced = pa.array([f" {t}" if t else "" for t in filled.to_pylist()], pa.string())
    data, offsets = text_bytes(spaced)
    space = data == 32
    starts = np.zeros(len(data) + 1, bool)
    starts[:-1] = space
    starts[1:-1] &= ~space[:-1]
    starts[offsets] = True
    bounds = np.flatnonzero(starts)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    hashes = Stretches(data).hashes(bounds[:-1], bounds[1:])
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    length = np.diff(bounds)[first]
    own = np.concatenate([[0], np.cumsum(length)])
    at = np.repeat(bounds[first] - own[:-1], length) + np.arange(own[-1])
    ids, counts = encode_chunks(data[at], own, model)
    begin = np.cumsum(counts) - counts
    n = counts[which]
    out = ids[np.repeat(begin[which] - np.cumsum(n) + n, n) + np.arange(n.sum())]
    per_chunk = np.concatenate([[0], np.cumsum(n)])
    return out, np.diff(per_chunk[np.searchsorted(bounds, offsets)])


def decode_ids(ids: np.ndarray, counts: np.ndarray, model: PieceModel) -> list[str]:
    """Texts from piece ids; the space put before each text goes again."""
    length = np.diff(model.bytes_at)[ids]
    ends = np.concatenate([[0], np.cumsum(length)])
    at = np.repeat(model.bytes_at[ids] - ends[:-1], length) + np.arange(ends[-1])
    raw, cuts = model.bytes[at].tobytes(), ends[np.concatenate([[0], np.cumsum(counts)])]
    return [raw[b + 1:e].decode("utf-8", "replace") if e > b else "" for b, e in zip(cuts[:-1], cuts[1:], strict=True)]


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file; by default the 32k model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def add_pieces(docs: DataFrame, serialized: bytes, text_column: str = "text") -> DataFrame:
    """Add ``piece_ids`` and ``round_trip``, whether decoding them gives the text again.

    A null text has null ids and an empty one none; both count as a round trip.
    """
    held = docs.sparkSession.sparkContext.broadcast(serialized)

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        model = _model(held.value)
        ids, counts = encode_texts(texts, model)
        lists = list_column(ids, counts)
        if texts.null_count:
            lists = pa.array([None if t is None else i for t, i in zip(texts.to_pylist(), lists.to_pylist(), strict=True)], lists.type)
        same = [a == (b or "") for a, b in zip(decode_ids(ids, counts, model), texts.to_pylist(), strict=True)]
        return {"piece_ids": lists, "round_trip": pa.array(same)}

    return add_text_columns(docs, "piece_ids array<int>, round_trip boolean", compute, text_column, SLICE_BYTES)


def documents_as_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return add_pieces(docs, read_model()).select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "round_trip")
