"""Scoring documents with a recurrent language model trained on the corpus itself.

All words of the training documents are counted. The most frequent thousand are symbols of
the recurrent model; any other word belongs to one of eight groups by its form, is predicted
as its group, and within the group by its count. Every task trains the model on its own
documents, starting from weights fitted on a small sample, and the tasks' weights are
averaged. Counts of words too rare for the table that every task gets are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from gridlens.llm import recurrent as R
from gridlens.llm.texts import LOWER, held_out, runs, slices, word_hashes
from gridlens.session import cut_lineage

#: The hash that stands for the end of a document, which counts as a word.
END_HASH = 1
TABLE_WORDS = 1 << 18
FLUSH = 1_000_000
WARM_UP_DOCUMENTS = 400
TRAINING_TOKENS = 1 << 19
STREAMS = 256
#: Words of the documents that are scored side by side; only their symbols are held, two bytes each.
SCORED_TOKENS = 1 << 21


@dataclass
class Vocabulary:
    """Counts of the most frequent words, sorted by hash, with their symbols, and sums over all."""

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    tokens: int
    words: int
    group_weight: np.ndarray  # summed count + 0.5 of each group, and 0.5 for all its unseen words
    symbol_counts: np.ndarray

    def look(self, hashes: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol and the count of each word, -1 for words that are not in the table."""
        if not len(self.hashes):
            return R.FREQUENT + groups, np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        symbol = np.where(known, self.symbols[at], -1)
        return np.where(symbol >= 0, symbol, R.FREQUENT + groups), np.where(known, self.counts[at], -1)


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and groups of each text's lower-cased words and its end, and the texts' bounds.

    A group tells whether a word has non-ASCII bytes, ends in a letter or digit, and is long.
    """
    data = LOWER[data]
    starts, ends, words = runs(data, bounds)
    hashes = word_hashes(data, starts, ends).view(np.int64)
    wide = np.concatenate([[0], np.cumsum(data >= 128)])
    last = data[ends - 1] if len(ends) else data[:0]
    plain = ((last >= 97) & (last <= 122)) | ((last >= 48) & (last <= 57)) | (last >= 128)
    groups = 4 * (wide[ends] > wide[starts]) + 2 * plain + (ends - starts > 8)
    return np.insert(hashes, words[1:], END_HASH), np.insert(groups, words[1:], 0), words + np.arange(len(words))


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in documents (text): hash, group, count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def merged():
            hashes, groups, counts = (np.concatenate(x) for x in zip(*held, strict=True))
            distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
            return distinct, groups[first], np.bincount(place, counts).astype(np.int64)

        for batch in batches:
            for _, data, bounds in slices(batch, "text"):
                hashes, groups, _ = tokens(data, bounds)
                distinct, first, times = np.unique(hashes, return_index=True, return_counts=True)
                held.append((distinct, groups[first], times))
                size += len(distinct)
                if size > FLUSH:
                    held = [merged()]
                    size = len(held[0][0])
                    if size > FLUSH // 2:
                        yield pa.RecordBatch.from_arrays([*map(pa.array, held[0])], ["hash", "group", "count"])
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([*map(pa.array, merged())], ["hash", "group", "count"])

    parts = docs.select("text").mapInArrow(count, "hash long, group long, count long")
    return parts.groupBy("hash").agg(F.min("group").alias("group"), F.sum("count").alias("count"))


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """The table of the most frequent words (at most 262,144) and the sums that scores need."""
    by_count = sorted(((r["count"], r.n) for r in counts.groupBy("count").agg(F.count("*").alias("n")).collect()), reverse=True)
    least, held = 1 << 62, 0
    for count, n in by_count:
        if held + n > TABLE_WORDS:
            break
        least, held = count, held + n
    table = counts.where(F.col("count") >= least).toArrow()
    hashes, groups, times = (table[c].to_numpy().astype(np.int64) for c in ("hash", "group", "count"))
    order = np.lexsort((hashes, -times))[: R.FREQUENT]
    symbols, symbol_counts = np.full(len(hashes), -1), np.zeros(R.SYMBOLS)
    symbols[order], symbol_counts[: len(order)] = np.arange(len(order)), times[order]
    weight = np.full(R.GROUPS, 0.5)
    for row in counts.groupBy("group").agg(F.sum("count").alias("c"), F.count("*").alias("n")).collect():
        weight[row.group] += row.c + 0.5 * row.n
        symbol_counts[R.FREQUENT + row.group] += row.c
    np.subtract.at(weight, groups[order], times[order] + 0.5)
    np.subtract.at(symbol_counts, R.FREQUENT + groups[order], times[order])
    by_hash = np.argsort(hashes)
    return Vocabulary(
        hashes[by_hash], times[by_hash], symbols[by_hash],
        sum(c * n for c, n in by_count), sum(n for _, n in by_count), weight, symbol_counts,
    )


def train(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Weights of the recurrent model, trained on all documents (doc_id, text)."""
    end = int(vocabulary.look(np.array([END_HASH]), np.array([0]))[0][0])

    def fit(start: np.ndarray, rate: float, streams: int, passes: int):
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trainer, held, seen = R.Trainer(start, end, rate), [], 0

            def learn():
                whole = np.concatenate([np.array([end]), *held])
                for _ in range(passes):
                    trainer.learn(whole, min(streams, max(1, len(whole) // 256)))
                return len(whole)

            for batch in batches:
                for _, data, bounds in slices(batch, "text"):
                    held.append(vocabulary.look(*tokens(data, bounds)[:2])[0])
                    if sum(map(len, held)) >= TRAINING_TOKENS:
                        seen, held = seen + learn(), []
            seen += learn() if held else 0
            yield pa.RecordBatch.from_pydict({"seen": [seen], "weights": [trainer.flat.tobytes()]})

        return work

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(len(first)), 0
        for batch in batches:
            for n, weights in zip(batch.column("seen").to_pylist(), batch.column("weights").to_pylist(), strict=True):
                total, seen = total + n * np.frombuffer(weights, np.float32), seen + n
        yield pa.RecordBatch.from_pydict({"seen": [seen], "weights": [(total / max(seen, 1)).astype(np.float32).tobytes()]})

    def averaged(rows: DataFrame, otherwise: np.ndarray) -> np.ndarray:
        parts = [(r.seen, np.frombuffer(r.weights, np.float32)) for r in rows.mapInArrow(average, schema).collect() if r.seen]
        return np.average([w for _, w in parts], 0, [n for n, _ in parts]).astype(np.float32) if parts else otherwise

    schema, first = "seen long, weights binary", R.initial_weights(vocabulary.symbol_counts)
    share = WARM_UP_DOCUMENTS / max(docs.count(), 1)
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).select("text")
    warm = averaged(some.repartition(1).mapInArrow(fit(first, 0.01, 64, 4), schema), first)
    return averaged(docs.select("text").mapInArrow(fit(warm, 0.003, STREAMS, 1), schema).repartition(16), warm)


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Score documents (doc_id, text) with a model of those that ``training`` picks.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under smoothed word frequencies) and score
    (log10 probability under the recurrent model). Null texts are empty: their only token is the
    end. Rows that repeat a doc_id are scored each by itself.
    """
    chosen = docs.where(training)
    counts = cut_lineage(count_words(chosen))
    vocabulary = read_vocabulary(counts)
    weights = train(chosen, vocabulary)
    end = int(vocabulary.look(np.array([END_HASH]), np.array([0]))[0][0])
    base_weight = vocabulary.tokens + 0.5 * (vocabulary.words + 1)

    def measure(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Symbols of a slice's words, the sums of each text, and the words that are not in the table."""
        hashes, groups, bounds = tokens(data, bounds)
        symbols, times = vocabulary.look(hashes, groups)
        sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[bounds])
        counted = np.where(times >= 0, np.log10(np.maximum(times, 0) + 0.5), 0.0)
        grouped = np.where(symbols >= R.FREQUENT, counted - np.log10(vocabulary.group_weight[groups]), 0.0)
        open_ones = times < 0
        return symbols.astype(np.int16), np.diff(bounds), sums(times > 0), sums(counted), sums(grouped), sums(open_ones), hashes[open_ones]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40

        def scored_rows(ids: list[pa.Array], parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            symbols, sizes, known, counted, grouped, open_ones, rare = map(np.concatenate, zip(*parts, strict=True))
            found = R.log_likelihoods(weights, symbols, np.concatenate([[0], np.cumsum(sizes)]), end) / np.log(10)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(row, row + len(sizes))), pa.concat_arrays(ids), pa.array(sizes), pa.array(known.astype(np.int64)),
                    pa.array(counted - sizes * np.log10(base_weight)), pa.array(found + grouped),
                    pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(open_ones)]), rare).cast(pa.list_(pa.int64())),
                ],
                ["row", "doc_id", "n_tokens", "known", "base", "score", "rare"],
            )

        ids, parts, held = [], [], 0
        for batch in batches:
            for rows, data, bounds in slices(batch, "text"):
                ids.append(rows.column("doc_id"))
                parts.append(measure(data, bounds))
                held += len(parts[-1][0])
                if held >= SCORED_TOKENS:
                    yield scored_rows(ids, parts)
                    row, ids, parts, held = row + sum(map(len, ids)), [], [], 0
        if parts:
            yield scored_rows(ids, parts)

    scored = cut_lineage(docs.select("doc_id", "text").mapInArrow(
        score, "row long, doc_id long, n_tokens long, known long, base double, score double, rare array<bigint>"
    ))
    rare = scored.select("row", F.explode("rare").alias("hash")).join(counts.select("hash", "count"), "hash", "left")
    rare = rare.groupBy("row").agg(F.count("count").alias("_known"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("_log"))
    more = F.coalesce("_log", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), (F.col("base") + more).alias("base_score"), (F.col("score") + more).alias("score"),
    )


def document_likelihoods(spark, sf_dir: str) -> DataFrame:
    """Score all documents, learning from four fifths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    out = F.coalesce(held_out(F.col("doc_id"), 5, 1), F.lit(False))
    scored = score_documents(docs, ~out)
    return scored.select("doc_id", out.alias("held_out"), *scored.columns[1:])
