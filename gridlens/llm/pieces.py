"""Subword pieces as the sentencepiece library cuts them, by merge rounds over numpy arrays.

A text is cut before each run of spaces into parts that no piece crosses. All parts not yet
known are encoded together: their characters lie in one flat array, every round finds the
best pair of neighbours in each part (on ties the leftmost), merges all of these at once and
closes the gaps, and parts without a pair drop out. Characters without a piece become bytes.
"""

from __future__ import annotations

import codecs
import heapq
import os
from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from gridlens.llm.known_ids import KnownIds
from gridlens.llm.texts import add_columns, free_memory

SPACE = "▁"
_NONE = np.int64(1 << 40)
#: Parts with more characters than this merge one pair at a time from a heap, as rounds would be many.
LONG_PART = 256
#: New parts merged at once, so that the arrays of a round stay small.
PARTS_AT_ONCE = 10_000

codecs.register_error("one_for_each_byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


class PieceCoder:
    """Encodes and decodes with one sentencepiece BPE model (identity normalisation, byte fallback)."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(k) for k in range(size)]
        byte = [model.is_byte(k) for k in range(size)]
        usable = [k for k in range(size) if not (byte[k] or model.is_control(k) or model.is_unknown(k))]
        self.id_of = {self.pieces[k]: k for k in usable}
        self.symbol_of = -1 - np.arange(0x110000)
        for piece, k in self.id_of.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = k
        self.byte_id = {int(self.pieces[k][3:5], 16): k for k in range(size) if byte[k]}
        scores = np.array([model.get_score(k) for k in range(size)])
        rank = np.unique(-scores, return_inverse=True)[1]
        # Every way to cut a piece in two pieces is a pair that merges into it.
        pairs = [
            (self.id_of[p[:k]] * size + self.id_of[p[k:]], rank[whole], whole)
            for p, whole in self.id_of.items() for k in range(1, len(p)) if p[:k] in self.id_of and p[k:] in self.id_of
        ]
        self.size = size
        keys, ranks, wholes = np.array(sorted(pairs), np.int64).reshape(-1, 3).T.copy()
        self.pair_keys, self.pair_ranks, self.pair_wholes = np.append(keys, _NONE), np.append(ranks, _NONE), np.append(wholes, -1)
        self.surface = [bytes([int(p[3:5], 16)]) if byte[k] else p.replace(SPACE, " ").encode() for k, p in enumerate(self.pieces)]
        self.surface[0] = " ⁇ ".encode()
        for k in range(size):
            if model.is_control(k):
                self.surface[k] = b""
        self.is_byte = np.array(byte)
        self.known = KnownIds(self._encode_parts, np.dtype(np.int32))

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the pair table, the last place for pairs that do not merge."""
        key = np.where((left >= 0) & (right >= 0), left * self.size + right, -1)
        at = np.searchsorted(self.pair_keys[:-1], key)
        return np.where(self.pair_keys[at] == key, at, len(self.pair_keys) - 1)

    def merge_rounds(self, symbols: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of all parts; returns the final symbols and their parts, in order."""
        done_symbols, done_parts, done_places = [], [], []
        place = np.arange(len(symbols))
        while len(symbols):
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            at = np.full(len(symbols), len(self.pair_keys) - 1)
            inner = np.flatnonzero(part[1:] == part[:-1])
            at[inner] = self._pair(symbols[inner], symbols[inner + 1])
            order = self.pair_ranks[at] * len(symbols) + np.arange(len(symbols))
            best = np.minimum.reduceat(np.where(self.pair_ranks[at] < _NONE, order, np.iinfo(np.int64).max), first)
            merging = best < np.iinfo(np.int64).max
            where = best[merging] % len(symbols)
            symbols[where] = self.pair_wholes[at[where]]
            active = np.repeat(merging, np.diff(np.append(first, len(symbols))))
            done_symbols.append(symbols[~active])
            done_parts.append(part[~active])
            done_places.append(place[~active])
            active[where + 1] = False
            symbols, part, place = symbols[active], part[active], place[active]
        if not done_symbols:
            return symbols, part
        order = np.argsort(np.concatenate(done_places), kind="stable")
        return np.concatenate(done_symbols)[order], np.concatenate(done_parts)[order]

    def merge_heap(self, symbols: list[int]) -> list[int]:
        """The same merges for one long part, the best pair first from a heap."""
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        pair = {int(k): (int(r), int(w)) for k, r, w in zip(self.pair_keys, self.pair_ranks, self.pair_wholes, strict=True)} if not hasattr(self, "_pairs") else self._pairs
        self._pairs = pair
        heap = []

        def offer(k):
            if k >= 0 and after[k] >= 0 and symbols[k] >= 0 and symbols[after[k]] >= 0:
                if found := pair.get(symbols[k] * self.size + symbols[after[k]]):
                    heapq.heappush(heap, (found[0], k, symbols[k], symbols[after[k]], found[1]))

        for k in range(len(symbols)):
            offer(k)
        gone = [False] * len(symbols)
        while heap:
            _, k, left, right, whole = heapq.heappop(heap)
            if gone[k] or symbols[k] != left or after[k] < 0 or symbols[after[k]] != right:
                continue
            next_one = after[k]
            symbols[k], gone[next_one], after[k] = whole, True, after[next_one]
            if after[k] >= 0:
                before[after[k]] = k
            offer(before[k])
            offer(k)
        return [s for s, out in zip(symbols, gone, strict=True) if not out]

    def _merge(self, parts: list[str]) -> list[bytes]:
        """The ids of each part. Characters without a piece carry -1 - code point meanwhile."""
        short = [p if len(p) <= LONG_PART else "" for p in parts]
        flat = self.symbol_of[np.frombuffer("".join(short).encode("utf-32-le"), np.uint32)]
        found, owner = self.merge_rounds(flat, np.repeat(np.arange(len(short)), [*map(len, short)]))
        ends = np.searchsorted(owner, np.arange(len(short) + 1))
        whole, cuts = found.astype(np.int32).tobytes(), (4 * ends).tolist()
        ids = [whole[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        for k in np.unique(owner[found < 0]).tolist():
            ids[k] = self._bytes(found[ends[k] : ends[k + 1]].tolist())
        for k, part in enumerate(parts):
            if len(part) > LONG_PART:
                ids[k] = self._bytes(self.merge_heap(self.symbol_of[[*map(ord, part)]].tolist()))
        return ids

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts, and how many each has."""
        spaced = [p.replace(" ", SPACE) for p in parts]
        ids = [x for start in range(0, len(parts), PARTS_AT_ONCE) for x in self._merge(spaced[start : start + PARTS_AT_ONCE])]
        return np.frombuffer(b"".join(ids), np.int32), np.array([*map(len, ids)]) // 4

    def _bytes(self, symbols: list[int]) -> bytes:
        """The ids of a part as 32-bit integers, with byte pieces for characters that have no piece."""
        ids = [i for s in symbols for i in ([s] if s >= 0 else [self.byte_id[b] for b in chr(-1 - s).encode()])]
        return np.array(ids, np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text, without begin or end ids."""
        spaced = [f" {t.replace(SPACE, ' ')}".encode() if t else b"" for t in texts]
        data, bounds = np.frombuffer(b"".join(spaced), np.uint8), np.cumsum([0, *map(len, spaced)])
        begins = data == 32
        begins[1:] &= data[:-1] != 32
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(begins)
        ids, ends = self.known.find(data, starts, np.append(starts, len(data))[1:])
        cuts = ends[np.searchsorted(starts, bounds)].tolist()
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; bytes that form no character become replacement characters."""
        surface = self.surface
        text = b"".join([surface[i] for i in ids]).decode("utf-8", "one_for_each_byte")
        if text.startswith(" ") and next(self.pieces[i] for i in ids if surface[i]).startswith(SPACE):
            return text[1:]
        return text


@lru_cache(maxsize=1)
def piece_coder(path: str) -> PieceCoder:
    """The coder of a model file, kept for the life of the process."""
    return PieceCoder(path)


def encode_pieces(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Encode whole texts and decode them again; the text column is dropped.

    Adds ``n_tokens``, ``ids`` and ``decoded``, the text that the ids stand for. A null text
    counts as an empty one, which has no ids. ``model`` is the path of a sentencepiece file that
    all executors can read.
    """

    def encode(data, bounds):
        coder = piece_coder(model)
        whole = data.tobytes()
        free_memory()  # what the slice before this one took
        ids = coder.encode([whole[a:b].decode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
        return [[*map(len, ids)], ids, [coder.decode(x.tolist()) for x in ids]]

    def done():
        piece_coder(model).known.forget()
        free_memory()

    return add_columns(docs, text, "n_tokens long, ids array<int>, decoded string", encode, done)


def piece_digests(encoded: DataFrame) -> DataFrame:
    """Replace ``ids`` and ``decoded`` by their SHA-256 digests, that of the decimal ids joined by commas."""
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    digests = [F.sha2(x.cast("binary"), 256).alias(f"{name}_sha256") for name, x in (("ids", ids), ("decoded", F.col("decoded")))]
    return encoded.select(*(f"`{c}`" for c in encoded.columns if c not in ("ids", "decoded")), *digests)


def document_pieces(spark, sf_dir: str) -> DataFrame:
    """Digests of every document's ids by the piece model in the folder that TOKENIZER_DIR names."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return piece_digests(encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
