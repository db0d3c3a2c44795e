"""Filters, joins, mixing, search and scores on small rows with a brute-force answer."""

import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridlens.llm import components, recurrent
from gridlens.llm.fingerprint import fingerprint, likeness
from gridlens.llm.language import languages_by_fold
from gridlens.llm.language_model import score_documents
from gridlens.llm.mixing import draw_mix, split_quotas, write_mix
from gridlens.llm.ngram_join import SHINGLES_PER_PART, join_by_ngrams, posting_parts, t_occurrence
from gridlens.llm.quality import quality_by_fold
from gridlens.llm.vector_index import nearest


def words(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "").split()


def near_copies():
    random.seed(3)
    texts = [None, "", " \n", "one", "ONE", "one two three", "Is " * 50, "Is " * 90]
    for _ in range(12):
        base = [f"w{random.randrange(10**6)}" for _ in range(random.choice([8, 40, 90]))]
        for _ in range(random.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(random.randrange(3)):
                copy[random.randrange(len(copy))] = f"x{random.randrange(10**6)}"
            texts.append(" ".join(copy))
    return [*enumerate(texts), (len(texts), texts[-1])]


def test_join_finds_exactly_the_linked_documents(spark):
    rows = near_copies()
    sets = {k: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if (w := words(t)) else set() for k, t in rows}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = join_by_ngrams(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), group[k]) for k in sets}


def test_texts_without_a_key_link_others(spark):
    chain = [" ".join(f"w{k}" for k in range(a, a + 60)) for a in (0, 6, 12)]
    docs = spark.createDataFrame([(1, chain[0]), (None, chain[1]), (3, chain[2]), (4, "alone")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in join_by_ngrams(docs).collect()} == {(1, 1), (None, 1), (3, 1), (4, 4)}


@pytest.mark.parametrize("per_partition", [5, 100_000])
def test_components_have_their_smallest_member(spark, monkeypatch, per_partition):
    monkeypatch.setattr(components, "EDGES_PER_PARTITION", per_partition)
    chain, star = [(k, k + 1) for k in range(10, 25)], [(99, k) for k in range(50, 60)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (3, -1), (-1, 3)], "x long, y long")
    found = {tuple(row) for row in components.connected_components(edges).collect()}
    assert found == {(k, 10) for k in range(10, 26)} | {(k, 50) for k in [*range(50, 60), 99]} | {(3, -1), (-1, -1)}


def test_long_texts_get_more_parts(spark):
    assert posting_parts(spark.createDataFrame([(SHINGLES_PER_PART,)] * 40, "n_shingles long")) == 40


def test_occurrence_search_counts_exactly():
    random.seed(1)
    query = np.array(sorted(random.sample(range(200), 60)), np.uint64)
    sets = [np.array(sorted(random.sample(range(200), random.randrange(1, 150))), np.uint64) for _ in range(80)]
    for least in (1, 5, 20, 40):
        expected = [k for k, s in enumerate(sets) if len(np.intersect1d(query, s)) >= least]
        assert sorted(t_occurrence(query, sets, [least] * len(sets))) == expected


def test_mix_meets_targets(spark):
    random.seed(2)
    rows = [(k, " ".join("a" * random.randrange(200)), random.choice(["a", "b", "c", None])) for k in range(900)] + [(900, None, "d")]
    found = draw_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), 8).collect()
    source, taken, target = {k: s for k, _, s in rows}, Counter(), {}
    for r in found:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in found))


def test_written_mix_holds_what_it_reports(spark, tmp_path):
    random.seed(8)
    rows = [(k, f"d{k} " * random.randrange(1, 90), random.choice("abc")) for k in range(300)] + [(300, "d300 d300", "a")] * 2 + [(301, None, "b")]
    found = write_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), f"{tmp_path}/mix", 8).collect()
    held, shards = Counter(), Counter()
    for r in spark.read.parquet(f"{tmp_path}/mix").collect():
        held.update(r.text.split())
        shards[r.doc_id, r.shard] += len(r.text.split())
    assert sorted(r.doc_id for r in found) == sorted(k for k, *_ in rows)
    reported = Counter()
    for r in found:
        reported[f"d{r.doc_id}"] += r.taken
        shards.subtract({(r.doc_id, s): sum(c.words for c in r.copies if c.shard == s) for s in {c.shard for c in r.copies}})
    assert +reported == held and not any(shards.values())


def test_quotas_are_split_exactly(spark):
    root = spark.createDataFrame([([7, 0, 30],)], "quotas array<bigint>")
    shards = split_quotas(root, 4).collect()
    assert len(shards) == 4 and np.sum([r.quotas for r in shards], 0).tolist() == [7, 0, 30]
    assert min(min(r.quotas) for r in shards) >= 0 and {sum(r.quotas) for r in shards} <= {9, 10}


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = {k: rng.standard_normal(6).tolist() for k in range(300)} | {300: [0.0] * 6, 301: None, 302: [math.nan] * 6}
    vectors[200] = vectors[7]
    found = nearest(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>"), "key % 50 = 0").collect()
    exact = {k: np.array(v, np.float32).astype(float) for k, v in vectors.items() if k < 300}
    for query in range(0, 300, 50):
        best = sorted((float(np.sqrt(((v - exact[query]) ** 2).sum())), k) for k, v in exact.items() if k != query)[:10]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == [k for _, k in best]


def test_repeated_vectors_count_once(spark):
    rng = np.random.default_rng(6)
    # Equal first halves put all vectors into one block.
    vectors = {k: [1.0] * 3 + rng.standard_normal(3).tolist() for k in range(60)}
    rows = [(k, v) for k, v in vectors.items() for _ in range(3)]
    close = [(99, [*vectors[0][:5], vectors[0][5] + 0.001 * n]) for n in range(1, 41)]
    found = nearest(spark.createDataFrame(rows + 30 * close[:1] + close, "vec_id long, embedding array<double>"), "key = 0").collect()
    far = sorted((math.dist(v, vectors[0]), k) for k, v in vectors.items() if k)
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == [99, *(k for _, k in far[:9])]


def test_scores_of_word_frequencies(spark):
    rows = [(k, t) for k, t in enumerate(["a b a", "B c.", None, "", "a zz é"] * 20)]
    found = score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 != 4).collect()
    counts = Counter(w for k, t in rows if k % 5 != 4 for w in [*words(t), None])
    total = sum(counts.values())
    for r in found:
        tokens = [*words(rows[r.doc_id][1]), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        assert r.base_score == pytest.approx(base) and r.score < 0
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)


def test_memory_of_scoring_does_not_grow_with_the_documents():
    weights, peaks = recurrent.initial_weights(np.ones(recurrent.SYMBOLS)), []
    for documents in (2_000, 10_000):
        symbols = (np.arange(documents * 64) % recurrent.SYMBOLS).astype(np.int16)
        tracemalloc.start()
        found = recurrent.log_likelihoods(weights, symbols, np.arange(documents + 1) * 64, 0)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert len(found) == documents and (found < 0).all()
    assert peaks[1] < 2 * peaks[0] and peaks[1] < 60e6


def test_fingerprints_tell_likeness(spark):
    long = " ".join(f"w{k}" for k in range(300))
    rows = spark.createDataFrame([(long, long.upper()), (long, long[: len(long) // 2]), (long, "other"), (None, ""), ("a", None)], "a string, b string")
    near = [r[0] for r in rows.select(likeness(fingerprint(rows.a), fingerprint(rows.b))).collect()]
    assert near[0] == 1 and 0.35 < near[1] < 0.65 and near[2:] == [0, 1, 0]


def test_texts_of_few_words_have_fingerprints(spark):
    texts = [" ".join(f"w{k}x{j}" for j in range(size)) for size in (1, 4, 5, 6, 7) for k in range(40)]
    rows = spark.createDataFrame([*zip(texts, texts[1:], strict=False)], "a string, b string")
    found = rows.select(F.size(fingerprint(rows.a)), likeness(fingerprint(rows.a), fingerprint(rows.b)), likeness(fingerprint(rows.a), fingerprint(F.lit(" ")))).collect()
    assert all(size > 0 and near == blank == 0 for size, near, blank in found)


def test_held_out_accuracy(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    found = languages_by_fold(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    found = quality_by_fold(docs, labels).join(labels, "doc_id").where("held_out")
    assert found.select(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_operators_take_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert join_by_ngrams(docs).count() == 0
    assert languages_by_fold(docs).count() == 0
    assert draw_mix(docs).count() == 0
    assert score_documents(docs, F.lit(True)).count() == 0
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true").count() == 0


def test_only_the_copy_itself_is_dropped(spark):
    a, b, c, d = (" ".join(f"{x}{k}" for k in range(40)) for x in "abcd")
    rows = [(1, a), (5, a + " end"), (5, b), (5, b), (5, c), (None, c + " end"), (None, d), (None, d + " end"), (None, None)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    found = Counter((r.doc_id, r.text and r.text[0]) for r in kept)
    assert found == Counter([(1, "a"), (5, "b"), (5, "c"), (None, "d"), (None, None)])


def test_pipeline_stages_keep_the_columns(spark):
    # The extra columns carry names that operators use themselves.
    rows = [(k, t, "en", "s", 0, 1.5, "x") for k, t in [*near_copies()[5:], (None, "no key")]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, key string")
    for name, stage in corpus_pipeline.STAGES:
        if name in ("language", "near copies", "mix"):
            columns, docs = docs.columns, stage(spark, docs, "")
            assert docs.columns == columns
    assert docs.count() > 0


def test_pipeline_sends_each_text_to_the_tasks_once(spark):
    docs = spark.createDataFrame([(1, "some text", "en"), (2, None, "en"), (3, "1 2 3", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    plan = kept._jdf.queryExecution().analyzed().toString()
    assert "MapInArrow" in plan and "text, text#" not in plan
    assert [*map(tuple, kept.collect())] == [(1, "some text", "en")]


def test_equal_rows_share_their_source_s_target(spark):
    rows = [(1, "a " * 100, "a")] * 60 + [(2, "b " * 100, "b")] * 200 + [(k, "c " * 100, "c") for k in range(3, 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = Counter()
    found = draw_mix(docs).collect()
    for r in found:
        taken[r.target] += r.taken
    assert len(found) == len(rows)
    # All that a source misses of its target is half a word for each of the equal rows.
    assert all(abs(words - target) <= 101 for target, words in taken.items())
