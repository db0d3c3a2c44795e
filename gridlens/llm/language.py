"""Language identification with string kernels.

Two texts are alike as far as they contain the same short byte sequences: the kernel is
the number of n-grams of one to four bytes that both contain, over the geometric mean of
their own numbers (a blended spectrum of presences, not counts). Training texts are
compared with a few landmark texts only (Nyström), and kernel ridge regression separates
each language from the rest. As the kernel is a product of presence rows, landmarks and
regression fold into one matrix, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window as W, functions as F

from gridlens.llm.texts import LOWER, add_columns, held_out

UNDETERMINED = "und"
SLOTS = 1 << 18
LENGTHS = (1, 2, 3, 4)

#: Letters keep their lower-case byte, all other ASCII characters become one space.
_LETTER = np.full(256, 32, np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)
_LETTER = _LETTER[LOWER]


@dataclass
class LanguageModel:
    languages: list[str]
    feature_of_slot: np.ndarray  # column of each n-gram slot, the last one for slots no landmark has
    weights: np.ndarray  # features x languages


def ngram_slots(data: np.ndarray) -> list[np.ndarray]:
    """The slot of the n-gram that starts at each byte, for every length."""
    letters = _LETTER[data].astype(np.uint32)
    code, found = np.zeros(len(data), np.uint32), []
    for length in LENGTHS:
        code = code[: len(data) - length + 1] * np.uint32(0x01000193) + letters[length - 1 :] if length <= len(data) else code[:0]
        mixed = (code + np.uint32(length)) * np.uint32(0x9E3779B1)
        found.append(mixed >> np.uint32(32 - 18))
    return found


def presence(data: np.ndarray, bounds: np.ndarray, column: np.ndarray, width: int) -> np.ndarray:
    """Rows of 0 and 1: which columns' n-grams each text contains. N-grams never cross texts."""
    rows = np.repeat(np.arange(len(bounds) - 1) * width, np.diff(bounds))
    last = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    table = np.zeros((len(bounds) - 1) * width, np.uint8)
    for length, slots in zip(LENGTHS, ngram_slots(data), strict=True):
        at = rows[: len(slots)] + column[slots]
        table[at[last[: len(slots)] >= length]] = 1
    return table.reshape(-1, width)


def has_letter(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each text has a letter: an ASCII one at once, others by Unicode."""
    ascii_letters = np.concatenate([[0], np.cumsum((_LETTER[data] != 32) & (data < 128))])
    found = ascii_letters[bounds[1:]] > ascii_letters[bounds[:-1]]
    for k in np.flatnonzero(~found & (np.diff(bounds) > 0)):
        found[k] = any(map(str.isalpha, data[bounds[k] : bounds[k + 1]].tobytes().decode("utf-8", "ignore")))
    return found


def _sample(rows: DataFrame, per_language: int) -> DataFrame:
    """At most so many distinct texts of each language, chosen by their own hash (same texts, same choice)."""
    hashed = rows.withColumn("_hash", F.xxhash64("text"))
    sizes = hashed.groupBy("lang").agg(F.approx_count_distinct("_hash").alias("_size"))
    place = F.pmod("_hash", F.lit(1_000_000_007)) / 1_000_000_007
    # The model has a column for each language, so the sizes are few enough to broadcast.
    # Copies of a text share its place, so thousands of them can be likely at once; they go before the ranking.
    likely = hashed.join(F.broadcast(sizes), "lang").where(place <= F.lit(3.0 * per_language) / F.col("_size"))
    rank = F.row_number().over(W.partitionBy("lang").orderBy("_hash"))
    return likely.dropDuplicates(["lang", "_hash"]).withColumn("_n", rank).where(F.col("_n") <= per_language).select("lang", "text")


def learn_languages(
    rows: DataFrame, per_language: int = 300, landmarks_per_language: int = 40, ridge: float = 0.01
) -> LanguageModel:
    """Fit the model on rows of (text, lang).

    It uses at most ``per_language`` distinct texts of each language. Rows without text or
    language are left out; without any row the model knows no language.
    """

    def distinct(data, bounds):
        slots = ngram_slots(data)
        each = ([s[a : max(b - n + 1, a)] for n, s in zip(LENGTHS, slots, strict=True)] for a, b in zip(bounds[:-1], bounds[1:], strict=True))
        return [[np.unique(np.concatenate(x)).astype(np.uint32).tobytes() for x in each]]

    usable = rows.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL AND text != ''")
    found = sorted((r.lang, bytes(r.slots)) for r in add_columns(_sample(usable, per_language), "text", "slots binary", distinct).collect())
    languages = sorted({lang for lang, _ in found})
    if not languages:
        return LanguageModel([], np.zeros(SLOTS, np.int64), np.zeros((1, 0), np.float32))
    slots = [np.frombuffer(x, np.uint32) for _, x in found]
    of = np.array([languages.index(lang) for lang, _ in found])
    chosen = np.concatenate([np.flatnonzero(of == k)[:landmarks_per_language] for k in range(len(languages))])

    known = np.unique(np.concatenate([slots[k] for k in chosen]))
    feature = np.full(SLOTS, len(known), np.int64)
    feature[known] = np.arange(len(known))

    def rows_of(which):
        table = np.zeros((len(which), len(known) + 1), np.float32)
        for k, x in enumerate(which):
            table[k, feature[slots[x]]] = 1
        table[:, -1] = 0
        return table / np.sqrt(np.maximum(table.sum(1, keepdims=True), 1))

    marks = rows_of(chosen)
    between = (marks @ marks.T).astype(np.float64)
    values, vectors = np.linalg.eigh(between)
    good = values > 1e-6 * values[-1]
    root = vectors[:, good] / np.sqrt(values[good])
    target = np.where(of[:, None] == np.arange(len(languages)), 1.0, -1.0)
    gram, moment = np.zeros((root.shape[1],) * 2), np.zeros((root.shape[1], len(languages)))
    for start in range(0, len(found), 256):
        near = rows_of(range(start, min(start + 256, len(found)))) @ marks.T @ root
        gram += near.T @ near
        moment += near.T @ target[start : start + 256]
    dual = root @ np.linalg.solve(gram + ridge * len(found) * np.eye(len(gram)), moment)
    return LanguageModel(languages, feature, (marks.T @ dual).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents; the text column is dropped unless ``keep_text`` is set.

    ``score`` runs from 0.5 (two languages equally likely) to 1. A text that is null or has
    no letter, and any text when the model knows no language, gets ``und`` with score 0.
    """
    names = np.array([*model.languages, UNDETERMINED], dtype=object)
    width = len(model.weights)

    def predict(data, bounds):
        found = has_letter(data, bounds)
        if len(names) == 1:
            return [[UNDETERMINED] * len(found), np.zeros(len(found))]
        best, score = np.zeros(len(found), int), np.zeros(len(found))
        step = max(1, (1 << 22) // width)
        for a in range(0, len(found), step):
            part = bounds[a : a + step + 1]
            seen = presence(data[part[0] : part[-1]], part - part[0], model.feature_of_slot, width)
            seen[:, -1] = 0
            norm = np.sqrt(np.maximum(seen.sum(1, dtype=np.int64), 1))
            near = np.sort(values := seen.astype(np.float32) @ model.weights / norm[:, None], axis=1)
            best[a : a + step] = values.argmax(1)
            lead = near[:, -1] - (near[:, -2] if near.shape[1] > 1 else -1)
            score[a : a + step] = 1 / (1 + np.exp(-6.0 * lead))
        return [names[np.where(found, best, len(names) - 1)], np.where(found, score, 0.0)]

    return add_columns(docs, text, "lang_pred string, score double", predict, keep_text=keep_text)


def languages_by_fold(docs: DataFrame) -> DataFrame:
    """Predict all documents' languages from the training folds' labels: doc_id, held_out, lang_pred, score."""
    rows = docs.select("doc_id", "text", "lang", F.coalesce(held_out(F.col("doc_id"), 4, 2), F.lit(False)).alias("held_out"))
    model = learn_languages(rows.where(~F.col("held_out")))
    return identify_languages(rows.select("doc_id", "held_out", "text"), model)


def document_languages(spark, sf_dir: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return languages_by_fold(docs)
