"""SentencePiece encoding and decoding of whole text columns by suffix-array matching.

Instead of merging symbols text by text, a slice of the column is encoded at
once.  Its distinct words (with the spaces before them) are concatenated and
indexed with a suffix array.  A binary search of every vocabulary piece in
the array gives all places where the piece occurs; these occurrences are the
edges of a graph over the text positions.  The edges are sorted by position
and relaxed from left to right.

For a byte-pair model, the tokens of a text are the only path on which every
two neighbouring pieces are *stable*: merging the characters of the two by
the model's priorities would end with just these two pieces.  Relaxing an
edge therefore checks that its piece is stable after the piece that reached
its start, and each position is reached by exactly one piece.  The result is
equal to that of the reference implementation of the model.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.tables import corpus_table, release_memory
from spendcast.llm.words import flat_ranges, hash_spans, mix, text_buffers, text_slices

SPACE_MARK = "▁"
# Text is encoded in slices of about this many bytes; a worker needs about a hundred times as much memory.
SLICE_BYTES = 1 << 18
_SEPARATOR = 0xFF  # never part of UTF-8
_NONE, _START, _UNKNOWN = -3, -2, -1
_CACHE_BITS = 20


def default_model_path() -> str:
    """The byte-fallback model in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass(frozen=True)
class PieceModel:
    """A byte-pair vocabulary as arrays; ``rank`` orders the merges, -1 marks single characters."""

    pieces: tuple[bytes, ...]  # with a plain space for the space mark; empty for special pieces
    byte_ids: np.ndarray
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pair_codes: np.ndarray
    pair_ranks: np.ndarray
    # Pieces of spaces only are merged last, from the left: their length, and which two can be neighbours.
    spaces: np.ndarray
    space_pairs: np.ndarray

    @property
    def longest(self) -> int:
        return max(map(len, self.pieces))


def load_model(path: str) -> PieceModel:
    """Read a byte-pair model with byte fallback and no text normalisation."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    norm, kinds = proto.normalizer_spec, proto.SentencePiece
    if (
        proto.trainer_spec.model_type != proto.trainer_spec.BPE
        or not proto.trainer_spec.byte_fallback
        or norm.precompiled_charsmap
        or norm.remove_extra_whitespaces
        or not norm.add_dummy_prefix
    ):
        raise ValueError(f"{path} is not a byte-pair model with byte fallback and plain spaces")
    words = [p.piece.replace(SPACE_MARK, " ") if p.type in (kinds.NORMAL, kinds.USER_DEFINED) else "" for p in proto.pieces]
    byte_ids = np.array([i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE])
    ids = {w: i for i, w in enumerate(words) if w}
    scores = np.array([p.score for p in proto.pieces])
    rank = np.full(len(words), -1)
    order = np.argsort(-scores, kind="stable")
    rank[order] = np.arange(len(words))
    spaces = np.array([len(w) if w and not w.strip(" ") else 0 for w in words])
    pairs = {
        (ids[w[:k]], ids[w[k:]]): i
        for w, i in ids.items()
        if not spaces[i]
        for k in range(1, len(w))
        if w[:k] in ids and w[k:] in ids
    }
    left, right = np.full(len(words), -1), np.full(len(words), -1)
    for w, i in ids.items():
        if len(w) == 1:
            rank[i] = -1
        elif not spaces[i]:
            parts = _last_merge([ids.get(c, _UNKNOWN) for c in w], pairs, rank)
            # A piece that merging never builds cannot occur.
            left[i], right[i] = parts if len(parts) == 2 and pairs.get(tuple(parts)) == i else (_NONE, _NONE)
    usable = [w.encode() if left[i] != _NONE else b"" for i, w in enumerate(words)]
    codes = np.array([a * len(words) + b for a, b in pairs], dtype=np.int64)
    by_code = np.argsort(codes)
    pair_ranks = rank[np.fromiter(pairs.values(), int, len(pairs))]
    return PieceModel(
        tuple(usable), byte_ids, rank, left, right, codes[by_code], pair_ranks[by_code], spaces, _space_pairs(spaces)
    )


def _space_pairs(spaces: np.ndarray) -> np.ndarray:
    """Whether a run of ``a + b`` spaces ends up as a piece of ``a`` and one of ``b``."""
    known, longest = set(spaces[spaces > 0].tolist()), int(spaces.max(initial=0))
    stable = np.zeros((longest + 1, longest + 1), dtype=bool)
    for n in range(2, 2 * longest + 1):
        run = [1] * n
        k = 0
        while k is not None:
            k = next((i for i in range(len(run) - 1) if run[i] + run[i + 1] in known), None)
            if k is not None:
                run[k : k + 2] = [run[k] + run[k + 1]]
        if len(run) == 2:
            stable[run[0], run[1]] = True
    return stable


def _last_merge(parts: list[int], pairs: dict, rank: np.ndarray) -> list[int]:
    """Merge by priority, the leftmost first among equals, until two parts are left."""
    while len(parts) > 2:
        found = [(rank[pairs[p]], k) for k, p in enumerate(zip(parts, parts[1:])) if p in pairs]
        if not found:
            break
        _, k = min(found)
        parts[k : k + 2] = [pairs[parts[k], parts[k + 1]]]
    return parts


class Encoder:
    """Encodes Arrow string columns with one model; keeps the stable pairs it has met."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.piece_ids = np.array([i for i, p in enumerate(model.pieces) if p])
        self.lengths = np.array([len(p) for p in model.pieces])
        width = -(-model.longest // 8)
        padded = b"".join(model.pieces[i].ljust(8 * width, b"\0") for i in self.piece_ids)
        self.keys = np.frombuffer(padded, ">u8").astype(np.uint64).reshape(-1, width)
        used = np.clip(self.lengths[self.piece_ids][:, None] - 8 * np.arange(width), 0, 8)
        self.masks = np.where(used > 0, np.uint64(2**64 - 1) << (64 - 8 * np.maximum(used, 1)).astype(np.uint64), 0).astype(np.uint64)
        self.cached = np.full(1 << _CACHE_BITS, -1, dtype=np.int64)
        self.cached_stable = np.zeros(1 << _CACHE_BITS, dtype=bool)

    def stable(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether ``piece`` can follow ``before``, for arrays of piece ids."""
        result = (before < 0) | (piece < 0)
        ask = np.flatnonzero(~result)
        code = before[ask].astype(np.int64) * len(self.lengths) + piece[ask]
        slot = (mix(code.astype(np.uint64)) >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        missed = self.cached[slot] != code
        if missed.any():
            new, first = np.unique(code[missed], return_index=True)
            fresh = self._stable_pairs(new // len(self.lengths), new % len(self.lengths))
            result[ask[~missed]] = self.cached_stable[slot[~missed]]
            result[ask[missed]] = fresh[np.searchsorted(new, code[missed])]
            at = slot[missed][first]
            self.cached[at] = new
            # Two new pairs may share a slot; the one that was kept decides its value.
            kept = self.cached[at] == new
            self.cached_stable[at[kept]] = fresh[kept]
        else:
            result[ask] = self.cached_stable[slot]
        return result

    def _stable_pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Undo the merges of both pieces, latest first, and see if one across them had priority."""
        m = self.model
        blank_a, blank_b = m.spaces[a], m.spaces[b]
        one_space = int(np.flatnonzero(m.spaces == 1)[0]) if (m.spaces == 1).any() else -1
        # Spaces are merged last, so next to other pieces they count as single ones.
        stable = np.where((blank_a > 0) & (blank_b > 0), m.space_pairs[blank_a, blank_b], True)
        open_ = ~((blank_a > 0) & (blank_b > 0))
        a = np.where(blank_a > 0, one_space, a)
        b = np.where(blank_b > 0, one_space, b)
        limit = np.full(len(a), np.iinfo(np.int64).max)
        while True:
            at = np.flatnonzero(open_)
            if not len(at):
                return stable
            x, y = a[at], b[at]
            code = x * len(self.lengths) + y
            k = np.minimum(np.searchsorted(m.pair_codes, code), len(m.pair_codes) - 1)
            beaten = (m.pair_codes[k] == code) & (m.pair_ranks[k] < limit[at])
            stable[at[beaten]] = False
            done = beaten | ((m.rank[x] < 0) & (m.rank[y] < 0))
            open_[at[done]] = False
            undo_left = ~done & (m.rank[x] > m.rank[y])
            undo_right = ~done & ~undo_left
            limit[at[undo_left]] = m.rank[x[undo_left]]
            a[at[undo_left]] = m.right[x[undo_left]]
            limit[at[undo_right]] = m.rank[y[undo_right]] + 1
            b[at[undo_right]] = m.left[y[undo_right]]

    def _occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece id of every occurrence of every piece in ``text``."""
        n, width = len(text), self.keys.shape[1]
        padded = np.zeros(n + 8 * width + 8, dtype=np.uint64)
        padded[:n] = text
        heads = np.zeros(n + 8 * width, dtype=np.uint64)
        for k in range(8):
            heads |= padded[k : k + len(heads)] << np.uint64(56 - 8 * k)
        # Suffix array by doubling: order by 8 bytes, then by pairs of ranks, up to the longest piece.
        suffixes, depth, values = np.argsort(heads[:n]), 8, heads[:n]
        while depth < 8 * width:
            in_order = values[suffixes]
            ranks = np.zeros(n + depth, dtype=np.uint64)
            ranks[suffixes] = np.r_[0, np.cumsum(in_order[1:] != in_order[:-1])] + 1
            if ranks.max() == n:
                break
            values = ranks[:n] * np.uint64(n + 1) + ranks[depth : depth + n]
            suffixes, depth = np.argsort(values), 2 * depth

        # The first 8 bytes find most pieces; only longer ones go on within their range.
        in_order = heads[suffixes]
        first = np.searchsorted(in_order, self.keys[:, 0])
        last = np.searchsorted(in_order, self.keys[:, 0] | ~self.masks[:, 0], side="right")
        longer = np.flatnonzero((self.lengths[self.piece_ids] > 8) & (first < last))
        keys, masks = self.keys[longer], self.masks[longer]

        def bound(after: bool) -> np.ndarray:
            low, high = first[longer], last[longer]
            while (low < high).any():
                middle = (low + high) // 2
                at = suffixes[np.minimum(middle, n - 1)]
                less, equal = np.zeros(len(at), bool), np.ones(len(at), bool)
                for w in range(1, width):
                    still = np.flatnonzero(equal & (masks[:, w] > 0))
                    head = heads[at[still] + 8 * w] & masks[still, w]
                    less[still] = head < keys[still, w]
                    equal[still] = head == keys[still, w]
                go_up = (less | equal if after else less) & (low < high)
                low, high = np.where(go_up, middle + 1, low), np.where(go_up | (low >= high), high, middle)
            return low

        first[longer], last[longer] = bound(False), bound(True)
        return suffixes[flat_ranges(first, last - first)], np.repeat(self.piece_ids, last - first)

    def encode_words(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words of ``text``, one after the other, and each word's number of pieces."""
        at, piece = self._occurrences(text)
        # Characters without a piece of their own become edges too, and bytes later.
        head = (text & 0xC0) != 0x80
        head[ends] = False
        head[at[self._is_character(text, at, piece)]] = False
        lost = np.flatnonzero(head)
        at, piece = np.r_[at, lost], np.r_[piece, np.full(len(lost), _UNKNOWN)]
        sizes = 1 + (text[lost] >= 0xC0) + (text[lost] >= 0xE0).astype(int) + (text[lost] >= 0xF0)
        to = at + np.r_[self.lengths[piece[: len(piece) - len(lost)]], sizes]
        word_of = np.repeat(np.arange(len(starts), dtype=np.int32), ends - starts + 1)
        # No merge can reach across a place that no edge crosses, so what lies between two such places is a
        # part of its own.  Words without spaces for pages, or in scripts without any, fall into many parts.
        crossing = np.cumsum(np.bincount(at + 1, minlength=len(text)) - np.bincount(to, minlength=len(text)))
        free = np.flatnonzero(crossing == 0)
        inside = text[free[:-1]] != _SEPARATOR
        first, last = free[:-1][inside], free[1:][inside]
        begin = np.zeros(len(text) + 1, dtype=bool)
        begin[first] = True
        # Edges by their place in the part: all parts move forward together.
        place = at - first[np.cumsum(begin)[at] - 1]
        # Stable sorting of 16-bit numbers takes linear time.
        order = np.argsort(place.astype(np.uint16) if place.max() < 1 << 16 else place, kind="stable")
        at, to, piece = at[order], to[order], piece[order]
        steps = np.r_[0, np.cumsum(np.bincount(place))]
        reached = np.full(len(text) + 1, _NONE)
        came_from = np.zeros(len(text) + 1, dtype=np.int64)
        for low, high in zip(steps[:-1], steps[1:]):
            a, t, p = at[low:high], to[low:high], piece[low:high]
            before = np.where(begin[a], _START, reached[a])
            open_ = np.flatnonzero(before != _NONE)
            good = open_[self.stable(before[open_], p[open_])]
            reached[t[good]] = p[good]
            came_from[t[good]] = a[good]
        # Walk back from every part's end and mark where its pieces end.
        marked = np.zeros(len(text) + 1, dtype=bool)
        here, origin = last, first
        while len(here):
            marked[here] = True
            here = came_from[here]
            going = here > origin
            here, origin = here[going], origin[going]
        stops = np.flatnonzero(marked)
        ids, width = reached[stops], np.ones(len(stops), dtype=np.int64)
        word = word_of[stops]
        raw = ids == _UNKNOWN
        width[raw] = stops[raw] - came_from[stops[raw]]
        out = np.repeat(ids, width)
        out[out == _UNKNOWN] = self.model.byte_ids[text[flat_ranges(came_from[stops[raw]], width[raw])]]
        return out, np.bincount(word, weights=width, minlength=len(ends)).astype(np.int64)

    def _is_character(self, text: np.ndarray, at: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Occurrences that cover exactly one character."""
        lead = text[at]
        return self.lengths[piece] == 1 + (lead >= 0xC0) + (lead >= 0xE0).astype(int) + (lead >= 0xF0)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Piece ids of each text; null for null, none for an empty text."""
        blank, empty = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        plain = pc.replace_substring(texts.cast(pa.large_string()), SPACE_MARK, " ")
        led = pc.if_else(pc.equal(pc.binary_length(plain), 0), plain, pc.binary_join_element_wise(blank, plain, empty))
        data, offsets = text_buffers(led)
        ids, counts = [np.zeros(0, dtype=np.int32)], np.zeros(len(texts), dtype=np.int64)
        for first, last in text_slices(offsets, SLICE_BYTES):
            own = data[offsets[first] : offsets[last]]
            if not len(own):
                continue
            bounds = offsets[first : last + 1] - offsets[first]
            # A word begins with the spaces before it; every text begins with one.
            space = own == 32
            fresh = space & ~np.r_[False, space[:-1]]
            fresh[bounds[:-1][np.diff(bounds) > 0]] = True
            starts = np.flatnonzero(fresh)
            ends = np.r_[starts[1:], len(own)]
            _, example, word = np.unique(hash_spans(own, starts, ends, fold_case=False), return_index=True, return_inverse=True)
            size = ends[example] - starts[example] + 1
            text = own[np.minimum(flat_ranges(starts[example], size), len(own) - 1)].copy()
            stop = np.cumsum(size) - 1
            text[stop] = _SEPARATOR
            pieces, length = self.encode_words(text, stop - size + 1, stop)
            begin = np.cumsum(length) - length
            ids.append(pieces[flat_ranges(begin[word], length[word])].astype(np.int32))
            row = np.searchsorted(bounds, starts, side="right") - 1
            counts[first:last] += np.bincount(row, weights=length[word], minlength=last - first).astype(np.int64)
        ends = np.r_[0, np.cumsum(counts)]
        lists = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
        return pc.if_else(texts.is_null(), pa.scalar(None, lists.type), lists)


class Decoder:
    """Turns piece ids back into text."""

    def __init__(self, model: PieceModel):
        pieces = list(model.pieces)
        for value, i in enumerate(model.byte_ids):
            pieces[i] = bytes([value])
        self.lengths = np.array([len(p) for p in pieces])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(pieces), np.uint8)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Text of each list of ids, without the space that encoding adds in front.

        Ids of control pieces have no text.  Bytes that form no UTF-8 become
        replacement characters.
        """
        ids = ids.cast(pa.large_list(pa.int32()))
        offsets = ids.offsets.to_numpy()
        flat = ids.values.to_numpy()[offsets[0] : offsets[-1]]
        length = self.lengths[flat]
        data = self.data[flat_ranges(self.starts[flat], length)]
        ends = np.r_[0, np.cumsum(length)][offsets - offsets[0]]
        led = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]
        )
        try:
            text = led.cast(pa.large_string())
        except pa.ArrowInvalid:
            text = pa.array([b.decode("utf-8", "replace") for b in led.to_pylist()], pa.large_string())
        rest = pc.utf8_slice_codeunits(text, 1)
        return pc.if_else(ids.is_null(), None, pc.if_else(pc.starts_with(text, " "), rest, text))


def encode_documents(docs: DataFrame, model: PieceModel, keep: Sequence[str] = ()) -> DataFrame:
    """Piece ids of every row of ``docs(doc_id, text)``, and whether decoding gives the text back.

    Returns ``doc_id, n_tokens, token_ids, restored`` and the columns named in ``keep``.  A null text has null
    ids, an empty text none.  ``restored`` is false only for texts that hold
    the space mark itself, which the model cannot tell from a space.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        encoder, decoder = Encoder(model), Decoder(model)
        for batch in batches:
            for first, last in text_slices(text_buffers(batch["text"])[1], SLICE_BYTES):
                texts = batch["text"].slice(first, last - first)
                ids = encoder.encode(texts)
                same = pc.equal(decoder.decode(ids), texts.cast(pa.large_string()))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, last - first),
                        pc.list_value_length(ids),
                        ids.cast(pa.list_(pa.int32())),
                        same,
                        *(batch[name].slice(first, last - first) for name in keep),
                    ],
                    ["doc_id", "n_tokens", "token_ids", "restored", *keep],
                )
            release_memory()

    kept = "".join(f", {name} {docs.schema[name].dataType.simpleString()}" for name in keep)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, token_ids array<int>, restored boolean"
    return docs.select("doc_id", F.col("text").cast("string"), *keep).mapInArrow(encode, schema + kept)


def document_tokens(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document with the model at ``model_path``."""
    return encode_documents(
        corpus_table(spark, base_dir, "documents"), load_model(model_path or default_model_path())
    )
