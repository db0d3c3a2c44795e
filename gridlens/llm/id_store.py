"""Token ids of whole documents in raw shard files, each with a perfect hash index by document key.

A shard holds a range of keys in ascending order. ``<shard>.ids`` is the bare payload: the
ids of its documents one after another as little-endian unsigned integers, of 16 bits if the
tokenizer's vocabulary allows it, else of 32.
``<shard>.index`` maps a key to its documents in constant time: a minimal perfect hash gives
each key its own slot, the slot holds a fingerprint of the key, so that unknown keys are
refused, and the row of its first document, whose offset in the payload is in the same file,
as is the number of bytes an id takes.
"""

from __future__ import annotations

import io
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from gridlens.llm.known_ids import KnownIds
from gridlens.llm.texts import mix, slices
from gridlens.session import work_path

END = 2
#: ASCII letters 1, other visible ASCII characters but digits and the apostrophe (which can draw letters to it) 2, line end 3.
_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127] = 2
_KINDS[[39, *range(48, 58)]] = 0
_KINDS[[*range(65, 91), *range(97, 123)]] = 1
_KINDS[10] = 3
#: Bytes that begin a visible character for certain: others may begin a wide space.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[[*range(33, 127), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True


class PerfectHash:
    """A minimal perfect hash over distinct 64-bit keys.

    Keys are thrown at twice as many bits as there are keys; those alone on their bit are
    placed, the others try the next level. A key's slot is the number of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0, *(int(x.sum()) for x in levels)])
        self.ranks = [np.cumsum(x) - x for x in levels]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.view(np.uint64) + np.uint64(level * 0x632BE59BD9B4E019 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            place = cls._place(keys, len(levels), 2 * len(keys))
            alone = np.bincount(place, minlength=2 * len(keys)) == 1
            levels.append(alone)
            keys = keys[~alone[place]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot. Keys that the hash was not built for get any slot, or -1."""
        found, open_keys = np.full(len(keys), -1), np.arange(len(keys))
        for k, bits in enumerate(self.levels):
            place = self._place(keys[open_keys], k, len(bits))
            hit = bits[place]
            found[open_keys[hit]] = self.before[k] + self.ranks[k][place[hit]]
            open_keys = open_keys[~hit]
        return found


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.view(np.uint64) ^ np.uint64(0xA0761D6478BD642F)) >> np.uint64(32)).astype(np.uint32)


class ShardIndex:
    """Where the documents of a shard lie: rows sorted by key, those without a key first."""

    def __init__(self, keys: np.ndarray, nulls: int, offsets: np.ndarray, width: int = 4, table: tuple | None = None):
        self.keys, self.nulls, self.offsets, self.width = keys, nulls, offsets, width
        if table is None:
            distinct, first = np.unique(keys, return_index=True)
            hashed = PerfectHash.build(distinct)
            fingerprints, rows = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.int64)
            slots = hashed.slots(distinct)
            fingerprints[slots], rows[slots] = _fingerprint(distinct), first + nulls
            table = hashed, fingerprints, rows
        self.hash, self.fingerprints, self.rows = table

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key's first document, -1 for keys that the shard lacks."""
        slots = self.hash.slots(keys)
        if not len(self.rows):
            return slots
        return np.where((slots >= 0) & (self.fingerprints[slots] == _fingerprint(keys)), self.rows[slots], -1)

    def dump(self) -> bytes:
        out = io.BytesIO()
        levels = {f"level{k}": np.packbits(x) for k, x in enumerate(self.hash.levels)}
        sizes = np.array([len(x) for x in self.hash.levels], np.int64)
        np.savez(
            out, keys=self.keys, nulls=self.nulls, offsets=self.offsets, width=self.width,
            fingerprints=self.fingerprints, rows=self.rows, sizes=sizes, **levels,
        )
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> ShardIndex:
        x = np.load(io.BytesIO(data))
        hashed = PerfectHash([np.unpackbits(x[f"level{k}"], count=int(n)).astype(bool) for k, n in enumerate(x["sizes"])])
        return cls(x["keys"], int(x["nulls"]), x["offsets"], int(x["width"]), (hashed, x["fingerprints"], x["rows"]))


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places where a byte-level tokenizer begins a new piece whatever else the texts hold.

    These are the start of a text, a space before a visible character, a mark after a letter, and a letter after a
    single line end. Pieces between them depend on nothing outside.
    """
    kind = _KINDS[data]
    # The second byte of an accented Latin letter; the signs for times and division are none.
    kind[1:][(data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)] = 1
    begins = np.zeros(len(data), bool)
    begins[:-1] = (data[:-1] == 32) & _VISIBLE[data[1:]]
    begins[1:] |= (kind[:-1] == 1) & (kind[1:] == 2)
    begins[2:] |= (kind[1:-1] == 3) & (kind[2:] == 1) & ((kind[:-2] == 1) | (kind[:-2] == 2))
    filled = np.diff(bounds) > 0
    begins[bounds[1:][filled] - 1] = False  # what follows a text's last byte belongs to another text
    begins[bounds[:-1][filled]] = True
    return np.flatnonzero(begins)


class TextCoder:
    """Encodes with a byte-level file of the tokenizers library, which gets each distinct word once."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Each character of a token's name stands for one byte.
        self.bytes_of = np.array([len(self.tokenizer.id_to_token(k)) for k in range(self.tokenizer.get_vocab_size())])
        self.kind = np.dtype("<u2" if len(self.bytes_of) <= 1 << 16 else "<u4")
        self.known = KnownIds(self._encode_words, self.kind, slots=1 << 21)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that the library cuts and encodes one by one, and how many each has."""
        found = []
        for start in range(0, len(words), 5_000):
            found += self.tokenizer.encode_batch_fast([words[start : start + 5_000]], is_pretokenized=True, add_special_tokens=False)[0].ids
        ids = np.array(found, self.kind)
        ends = np.searchsorted(np.cumsum(self.bytes_of[ids]), np.cumsum([len(w.encode()) for w in words])) + 1
        return ids, np.diff(ends, prepend=0)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """The ids of each text of a slice. A text with an added token is encoded as one word."""
        starts = word_starts(data, bounds)
        whole = data.tobytes()
        for token in self.added:
            if token in whole:
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    if whole.find(token, a, b) >= 0:
                        starts = starts[(starts <= a) | (starts >= b)]
        ids, ends = self.known.find(data, starts, np.append(starts, len(data))[1:])
        cuts = ends[np.searchsorted(starts, bounds)].tolist()
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=1)
def text_coder(path: str) -> TextCoder:
    """The coder of a tokenizer file, kept for the life of the process."""
    return TextCoder(path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that all executors share."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def write_shards(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Encode documents (doc_id, text) and write them to ``folder`` in ascending doc_id order.

    Every text ends with the id 2; a null text is an empty one. Documents without doc_id come
    first, and rows that share one stay together. Returns the manifest, one row for each shard:
    shard, documents, ids, start (the ids of all shards before). A task that runs again replaces
    its files as a whole.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        system.create_dir(base, recursive=True)
        task = TaskContext.get()
        shard, keys, nulls, sizes = f"{task.partitionId():06d}", [], 0, []
        trial = f"{base}/_{shard}-{task.taskAttemptId()}"
        coder = text_coder(tokenizer)
        width, end = coder.kind.itemsize, np.array([END], coder.kind).tobytes()
        with system.open_output_stream(f"{trial}.ids") as out:
            for batch in batches:
                nulls += batch.column("doc_id").null_count
                keys.append(batch.column("doc_id").drop_null().to_numpy(zero_copy_only=False))
                for _, data, bounds in slices(batch, "text"):
                    for ids in coder.encode(data, bounds):
                        out.write(ids.tobytes() + end)
                        sizes.append(len(ids) + 1)
        index = ShardIndex(np.concatenate([np.empty(0, np.int64), *keys]), nulls, np.cumsum([0, *sizes]), width)
        with system.open_output_stream(f"{trial}.index") as out:
            out.write(index.dump())
        for kind in ("ids", "index"):
            system.move(f"{trial}.{kind}", f"{base}/{shard}.{kind}")
        yield pa.RecordBatch.from_pydict({"shard": [shard], "documents": [len(sizes)], "ids": [int(index.offsets[-1])]})

    placed = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = sorted(placed.mapInArrow(write, "shard string, documents long, ids long").collect())
    starts = np.cumsum([0, *(row.ids for row in written)]).tolist()
    rows = [(*row, start) for row, start in zip(written, starts[:-1], strict=True)]
    return docs.sparkSession.createDataFrame(rows, "shard string, documents long, ids long, start long")


def read_documents(manifest: DataFrame, folder: str) -> DataFrame:
    """Read every document back through the index: doc_id, start, n_tokens, ids_crc32.

    The checksum is that of the ids as little-endian unsigned 32-bit integers, however they are stored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        for batch in batches:
            for shard, start in zip(batch.column("shard").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with system.open_input_file(f"{base}/{shard}.index") as file:
                    index = ShardIndex.load(file.read())
                distinct, times = np.unique(index.keys, return_counts=True)
                first = index.find(distinct)
                rows = np.concatenate([np.arange(index.nulls), np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())])
                keys = pa.concat_arrays([pa.nulls(index.nulls, pa.int64()), pa.array(np.repeat(distinct, times), pa.int64())])
                begin, end, width = index.offsets[rows], index.offsets[rows + 1], index.width
                with system.open_input_file(f"{base}/{shard}.ids") as file:
                    stored = (file.read_at(width * (b - a), width * a) for a, b in zip(begin.tolist(), end.tolist(), strict=True))
                    checks = [zlib.crc32(np.frombuffer(ids, f"<u{width}").astype("<u4")) for ids in stored]
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(begin + start), pa.array(end - begin), pa.array(checks, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    shards = manifest.repartition(max(1, manifest.count()), "shard")
    return shards.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents into shard files in the session's shared folder, and read them back."""
    folder = work_path(spark, "token-ids", unique=True)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return read_documents(write_shards(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder), folder)
