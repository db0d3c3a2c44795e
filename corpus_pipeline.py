"""From raw documents to encoded training text, in five stages.

Each stage takes the documents that the one before it kept, written as Parquet in between:
texts without a recognisable language go, then those of low quality, then all but one of each
group of near copies; the rest is mixed to the sources' target shares and encoded.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.llm.language import UNDETERMINED, identify_languages, learn_languages
from gridlens.llm.mixing import mixed_texts
from gridlens.llm.ngram_join import join_by_ngrams
from gridlens.llm.pieces import encode_pieces
from gridlens.llm.quality import learn_quality, score_quality
from gridlens.session import work_path


def _packed(docs: DataFrame) -> DataFrame:
    """Texts beside all other columns in one, so that none of these can clash with a new one."""
    return docs.select(F.struct(*(f"`{c}`" for c in docs.columns if c.lower() != "text")).alias("_row"), "text")


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return rows.select("_row.*", "text").select(*(f"`{c}`" for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told; null texts and texts without letters go."""
    model = learn_languages(docs)
    return _unpacked(identify_languages(_packed(docs), model, keep_text=True).where(F.col("lang_pred") != UNDETERMINED), docs)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score reaches the classifier's threshold."""
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _unpacked(score_quality(_packed(docs), model, keep_text=True).where("predicted = 1"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies, and of equal rows one.

    Rows are told apart by doc_id and a hash of the text, as several may share a doc_id or have none;
    those without one come last.
    """
    key = F.struct(F.isnull("doc_id").alias("keyless"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.xxhash64("text").alias("text"))
    rows = docs.select(F.struct("*").alias("_row"), key.alias("doc_id"), "text")
    copies = join_by_ngrams(rows).where("doc_id != component_id").select("doc_id").distinct()
    return rows.drop("text").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select("_row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep, cut or leave out documents so that each source has its target share of words."""
    return mixed_texts(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, by the piece model in the folder that TOKENIZER_DIR names."""
    return encode_pieces(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("near copies", keep_one_of_each_group),
    ("mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written to the shared work folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus/{name.replace(' ', '-')}", unique=True)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
