"""Mixing sources to target weights, in blocks that a splitting tree deals out to shards.

Every source gives a stated number of words. Its documents are hashed into blocks, and a
permutation of the blocks decides which are drawn: all of them once for each whole pass over
the source, then as many as the rest needs, the last one in part. A tree then splits the
drawn blocks among the output shards: each node sends a random half of its blocks to the
left, so the counts of every source there follow the multivariate hypergeometric
distribution, and the quotas of all shards sum exactly to what was drawn. Each shard takes
its quota from the source's permuted blocks, without overlap, and is shuffled by itself.

Only built-in functions run: large sources are split by blocks, and the tables of sources,
blocks and quotas stay small whatever the number of documents.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from gridlens.llm.broadcasts import sent_if_small
from gridlens.session import cut_lineage, work_path

#: Words are runs of characters other than white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORDS_PER_BLOCK = 100_000
MOST_BLOCKS = 20_000
#: Shards grow in number with the corpus up to MOST_SHARDS, then in files.
WORDS_PER_FILE = 10_000_000
MOST_SHARDS = 1024
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``place`` and ``target`` to sources (source, source_size).

    In code-point order, null last, the sources get the given weights in turn. Each may reach at
    most three times its size; what it cannot take goes to the others by weight.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    placed = sizes.withColumn("place", F.row_number().over(by_name) - 1)
    placed = placed.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod("place", F.lit(len(weights))) + 1))
    placed = placed.withColumn("_most", F.col("source_size") * MOST_REPEATS)
    # Sources are full in the order of their limit per weight; each is asked what is left for it and those after it.
    fill = W.orderBy(F.col("_most") / F.col("_weight"), "place")
    rest, everyone = fill.rowsBetween(W.currentRow, W.unboundedFollowing), W.partitionBy()
    left = F.sum("source_size").over(everyone) - (F.sum("_most").over(fill.rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("_most"))
    asked = placed.withColumn("_level", left / F.sum("_weight").over(rest))
    full = F.col("_most") <= F.col("_level") * F.col("_weight")
    level = F.min(F.when(~full, F.struct(F.col("_most") / F.col("_weight"), "place", "_level"))).over(everyone)["_level"]
    target = F.when(full, F.col("_most").cast("double")).otherwise(level * F.col("_weight"))
    return asked.select("source", "source_size", "place", target.alias("target"))


def split_quotas(quotas: DataFrame, shards: int) -> DataFrame:
    """Deal blocks out to shards: one row (shard, quotas) per shard from one row with all quotas.

    ``quotas`` is an array with the number of blocks of each source; ``shards`` is a power of two.
    """
    level = quotas.select(F.lit(0).cast("long").alias("shard"), "quotas")
    for depth in range(int(log2(shards))):
        # Blocks pass one after another; each goes left with the chance (places left) / (blocks left).
        drawn = f"""
            aggregate(
              sequence(1, size(quotas)),
              named_struct('blocks', aggregate(quotas, 0L, (a, q) -> a + q),
                           'places', aggregate(quotas, 0L, (a, q) -> a + q) div 2, 'left', cast(array() AS array<bigint>)),
              (s, k) -> transform(
                array(aggregate(
                  IF(quotas[k - 1] > 0, sequence(1L, quotas[k - 1]), cast(array() AS array<bigint>)),
                  named_struct('blocks', s.blocks, 'places', s.places),
                  (t, i) -> named_struct(
                    'blocks', t.blocks - 1L,
                    'places', t.places - IF(pmod(xxhash64({depth}, shard, k, i), 2147483647L) / 2147483647D * t.blocks < t.places, 1L, 0L)))),
                t -> named_struct('blocks', t.blocks, 'places', t.places, 'left', concat(s.left, array(s.places - t.places))))[0],
              s -> s.left)"""
        halves = level.withColumn("_left", F.expr(drawn))
        level = halves.selectExpr(
            "inline(array(named_struct('shard', shard * 2, 'quotas', _left),"
            " named_struct('shard', shard * 2 + 1, 'quotas', zip_with(quotas, _left, (q, l) -> q - l))))"
        )
    return level


def _deal(sized: DataFrame, shards: int | None) -> tuple[DataFrame, DataFrame, int]:
    """Draw blocks of the documents (_id, source, size) and deal them out to shards.

    Returns the sources with their number of ``_blocks``; for each drawn block its ``_slots``; and how
    many files a shard needs. A slot is a copy of the block: its shard and, if the copy is cut short,
    the last ``_id`` in it (``edge``) and the words to take of that document (``rest``).
    """
    sources = cut_lineage(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    per_block = max(WORDS_PER_BLOCK, ceil(total / MOST_BLOCKS))
    if shards is None:
        shards = min(1 << max(ceil(log2(max(total, 1) / WORDS_PER_FILE)), 0), MOST_SHARDS)
    sources = sources.withColumn("_blocks", F.greatest(F.ceil(F.col("source_size") / per_block), F.lit(1)))
    placed = _placed(sized, sources)

    # Which blocks are drawn in which pass, and how many words of each.
    blocks = placed.groupBy("place", "_block").agg(F.sum("size").alias("_words"), F.first("source_size").alias("_all"), F.first("target").alias("_target"))
    permuted = W.partitionBy("place").orderBy(F.xxhash64(F.lit("draw"), "place", "_block"), "_block")
    blocks = blocks.withColumn("_start", F.sum("_words").over(permuted.rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("_words"))
    drawn = blocks.where("_words > 0").withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))))
    wanted = F.round("_target").cast("long") - F.col("_pass") * F.col("_all") - F.col("_start")
    drawn = drawn.withColumn("_take", F.least("_words", wanted)).where("_take > 0")
    in_source = W.partitionBy("place").orderBy(F.xxhash64(F.lit("deal"), "place", "_block", "_pass"), "_block", "_pass")
    drawn = cut_lineage(drawn.select("place", "_block", "_take", "_words", F.row_number().over(in_source).cast("long").alias("_number")))

    # One drawn block of a source at most is cut short: the document in which its words run out.
    cut = drawn.where("_take < _words").select("place", "_block", "_number", "_take")
    rows = placed.join(F.broadcast(cut), ["place", "_block"]).groupBy("place", "_number", "_take", "_id", "size").agg(F.count("*").alias("_equal"))
    before = F.sum(F.col("size") * F.col("_equal")).over(W.partitionBy("place").orderBy("_id", "size").rowsBetween(W.unboundedPreceding, W.currentRow))
    rows = rows.withColumn("_rest", F.col("_take") - before + F.col("size") * F.col("_equal")).where("_rest > 0 AND _rest <= size * _equal")
    edges = rows.select("place", "_number", F.col("_id").alias("edge"), F.round(F.col("_rest") / F.col("_equal")).cast("long").alias("rest"))

    # Which shard takes which of a source's drawn blocks.
    counts = sources.select("place").join(drawn.groupBy("place").agg(F.count("*").alias("n")), "place", "left")
    quotas = counts.agg(F.expr("transform(array_sort(collect_list(struct(place, coalesce(n, 0L) AS n))), x -> x.n)").alias("quotas"))
    dealt = split_quotas(quotas, shards).select("shard", F.posexplode("quotas").alias("place", "_quota"))
    end = F.sum("_quota").over(W.partitionBy("place").orderBy("shard").rowsBetween(W.unboundedPreceding, W.currentRow))
    dealt = dealt.withColumn("_end", end).where("_quota > 0")
    dealt = dealt.select("place", "shard", F.explode(F.sequence(F.col("_end") - F.col("_quota") + 1, "_end")).alias("_number"))
    slot = F.struct(F.col("shard").cast("int").alias("shard"), "edge", "rest")
    slots = drawn.join(dealt, ["place", "_number"]).join(edges, ["place", "_number"], "left")
    slots = cut_lineage(slots.groupBy("place", "_block").agg(F.array_sort(F.collect_list(slot)).alias("_slots")))
    return sources, slots, ceil(total / shards / WORDS_PER_FILE)


def _placed(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the columns of each row's source, and the block that its ``_id`` falls into."""
    named = sent_if_small(sources.withColumnRenamed("source", "_source"), F.col("_source"))
    return rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn("_block", F.pmod("_id", "_blocks"))


def _with_copies(rows: DataFrame, sources: DataFrame, slots: DataFrame) -> DataFrame:
    """Add ``copies`` to rows (_id, source): the shard of each copy and its ``words``, null for the whole text."""
    # There are at most three slots in each of MOST_BLOCKS blocks and one block more for each source.
    placed = _placed(rows, sources).join(sent_if_small(slots, F.lit("-" * 100)), ["place", "_block"], "left")
    copies = """filter(transform(filter(coalesce(_slots, array()), s -> s.edge IS NULL OR _id <= s.edge),
        s -> named_struct('shard', s.shard, 'words', IF(_id = s.edge, s.rest, NULL))), c -> c.words IS NULL OR c.words > 0)"""
    return placed.withColumn("copies", F.expr(copies))


def _sized(docs: DataFrame) -> DataFrame:
    return cut_lineage(docs.select("doc_id", _row_id(docs).alias("_id"), "source", word_count(F.col("text")).alias("size")))


def _row_id(docs: DataFrame) -> Column:
    return F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns))


def _plan(sized: DataFrame, sources: DataFrame, slots: DataFrame) -> DataFrame:
    words = F.expr("transform(IF(size > 0, copies, array()), c -> named_struct('shard', c.shard, 'words', coalesce(c.words, size)))")
    return _with_copies(sized, sources, slots).select("doc_id", "_id", "size", "source_size", "target", words.alias("copies"))


def draw_mix(docs: DataFrame, shards: int | None = None) -> DataFrame:
    """Plan the mix of documents (doc_id, text, source).

    Returns doc_id, size, source_size, target, taken and ``copies``: the shard and the number of
    words of every copy drawn, where only a source's last copy can be cut short. ``taken`` is
    the sum of these words, at most three times the size. Sources end within one word of their
    targets. The choice follows hashes of the rows, so reruns agree. Null texts have size 0; a
    null source is a source. Rows that are equal in all columns are separate documents with the
    same copies; if the last words of a source fall to them, each gives its share of these, to
    the nearest word. ``shards`` is a power of two; without it the size of the corpus decides.
    Blocks hold 100,000 words, and more where a corpus would have over 20,000 of them.
    """
    sized = _sized(docs)
    sources, slots, _ = _deal(sized, shards)
    return _plan(sized, sources, slots).drop("_id").withColumn("taken", F.expr("aggregate(copies, 0L, (a, c) -> a + c.words)"))


def mixed_texts(docs: DataFrame, shards: int | None = None) -> DataFrame:
    """The mixed corpus of ``draw_mix``: a row of documents for every copy, with its ``shard``, in shuffled order.

    Cut copies keep their first words with the white space before them, and ``n_chars``, where the
    documents have it, follows the text. Texts without words are left out.
    """
    return _drawn(docs, *_deal(_sized(docs), shards)).select("_row.*", "shard")


def write_mix(docs: DataFrame, folder: str, shards: int | None = None) -> DataFrame:
    """Write the mixed corpus to a new folder, as Parquet, and say what it holds of each document.

    Returns doc_id, size, source_size, target, taken and copies as ``draw_mix`` does, but ``taken``
    counts the words in the written texts. The rows there have a column ``_id`` that tells documents apart.
    """
    sized = _sized(docs)
    sources, slots, files = _deal(sized, shards)
    _drawn(docs, sources, slots, files).select(*(f"_row.`{c}`" for c in docs.columns if c not in ("_id", "shard")), "shard", "_id").write.parquet(folder)
    written = docs.sparkSession.read.parquet(folder).groupBy("_id").agg(F.sum(word_count(F.col("text"))).alias("_words"), F.count("*").alias("_rows"))
    # Equal rows have the same copies each, and share the words written for all of them.
    taken = F.coalesce(F.expr("_words * size(copies) div _rows"), F.lit(0)).cast("long")
    found = _plan(sized, sources, slots).join(written, "_id", "left")
    return found.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "copies")


def _drawn(docs: DataFrame, sources: DataFrame, slots: DataFrame, files: int) -> DataFrame:
    """A row (_row, shard, _id) for every copy drawn, shuffled within shards.

    Blocks and sources are small tables that go to the documents, so texts move only once, to their shards.
    """
    rows = docs.where(F.col("text").rlike(WORD_PATTERN)).select(F.struct(*(f"`{c}`" for c in docs.columns if c != "shard")).alias("_row"), _row_id(docs).alias("_id"), "source")
    rows = _with_copies(rows, sources, slots).select("_row", "_id", F.explode("copies").alias("_copy"))
    words = F.regexp_extract_all("_row.text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.array_join(F.slice(words, F.lit(1), F.col("_copy.words").cast("int")), "")
    row = F.col("_row").withField("text", cut)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.char_length(cut).cast(docs.schema["n_chars"].dataType))
    rows = rows.select(F.when(F.col("_copy.words").isNull(), F.col("_row")).otherwise(row).alias("_row"), F.col("_copy.shard").alias("shard"), "_id")
    return rows.repartition("shard", F.pmod("_id", F.lit(max(files, 1)))).sortWithinPartitions("shard", F.xxhash64(F.lit("shuffle"), "_id"))


def document_mix(spark, sf_dir: str) -> DataFrame:
    """Mix all sources in the session's shared folder; returns how many words of every document went into the mix."""
    return write_mix(spark.read.parquet(f"{sf_dir}/documents.parquet"), work_path(spark, "mix", unique=True))
