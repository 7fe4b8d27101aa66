"""Learned scores, vector search and mixing on small made-up inputs."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from maintspend.llm import mixing, quality, suffix_tree, toxicity, vector_search


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    points = np.vstack([rng.normal(0, 1, (300, 8)), np.ones((150, 8)), rng.normal(3, 0.1, (150, 8))])
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [math.nan] * 8), (902, [None] * 8)]
    vectors = spark.createDataFrame(rows, "id bigint, e array<double>") \
        .select("id", vector_search.scaled_vector(F.col("e")).alias("v"))
    found = vector_search.top_k(vectors, vectors.filter("id % 20 = 0"), k=7).collect()
    scaled = np.floor(points * 64).astype(int)
    wanted = {(q, rank, int(i), int(scaled[i] @ scaled[q])) for q in range(0, 600, 20) for rank, i in enumerate(
        [i for i in np.lexsort((np.arange(600), -(scaled @ scaled[q]))) if i != q][:7], 1)}
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)
    assert vector_search.top_k(vectors.limit(0), vectors).count() == 0
    assert vector_search.top_k(vectors.filter("id < 3"), vectors.filter("id < 3"), k=7).count() == 6


def test_suffix_tree_is_a_distribution_and_beats_frequencies(spark):
    rng = random.Random(1)
    follow = {w: rng.sample("abcdefgh", 2) for w in "abcdefgh"}

    def text(n):
        words = [rng.choice("abcdefgh")]
        while len(words) < n:
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(words)

    rows = [(i, text(60)) for i in range(150)] + [(200, None), (201, "Unseen words\there"), (202, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    texts = suffix_tree.hashed_texts(docs)
    tree = suffix_tree.train(texts.filter("doc_id < 100"))
    groups = {r.key: r for r in tree.groups.collect()}

    def row(words):
        keys = np.array([xxhash.xxh64_intdigest(w.encode()) for w in words], np.uint64)
        while len(keys) > 1:
            keys = suffix_tree.group_key(keys[:-1], keys[1:])
        return groups.get(int(keys.view(np.int64)[0]))

    letters = ["", *"abcdefgh"]
    contexts = [(a,) for a in letters] + [(a, b) for a in letters for b in letters[1:]]
    assert sum(getattr(row(c), "rest", None) is not None for c in contexts) > 8  # every letter is a context of its own
    for context in contexts:
        above = [context[i:] for i in range(len(context))]
        rest = sum(getattr(row(c), "rest", None) or 0 for c in above)
        p = [10 ** (row([w]).base + rest + sum(getattr(row([*c, w]), "listed", None) or 0 for c in above)) for w in letters]
        assert sum(p) + 10 ** (tree.unseen + rest) == pytest.approx(1)
    seen = Counter(w for i, t in rows if i < 100 for w in t.split() + [""])
    got = {r.doc_id: r for r in suffix_tree.score(texts, tree).collect()}
    for i, t in rows:
        tokens = (t or "").lower().split() + [""]
        base = sum(math.log10((seen[w] + 0.1) / (tree.total + 0.1 * (len(seen) + 1))) for w in tokens)
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(w in seen for w in tokens))
        assert got[i].base_score == pytest.approx(base)
        assert not 100 <= i < 150 or got[i].score > got[i].base_score + 10
    again = {r.doc_id: r for r in suffix_tree.score(texts.union(texts), tree).collect()}
    assert again[5].score == pytest.approx(got[5].score) and again[5].n_tokens == 61


def test_suffix_tree_learns_pairs_that_are_a_tiny_share_of_the_corpus(spark):
    rng = random.Random(2)
    # Made-up words; "salt" and "lake" are 30 of 600,000 tokens each.
    rows = [(i, " ".join(rng.choices("abcdefgh", k=20_000)) + " salt lake") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    asked = spark.createDataFrame([(1, "salt lake"), (2, "lake salt")], "doc_id bigint, text string")
    got = {r.doc_id: r for r in suffix_tree.score(suffix_tree.hashed_texts(asked), suffix_tree.train(suffix_tree.hashed_texts(docs))).collect()}
    assert got[1].score > got[1].base_score + 3 and got[1].score > got[2].score + 3


def test_suffix_tree_keeps_contexts_as_long_as_they_tell(spark):
    rng = random.Random(3)
    follow = {a + b + c: rng.choice("abcd") for a in "abcd" for b in "abcd" for c in "abcd"}

    def text(n):
        words = rng.choices("abcd", k=3)
        while len(words) < n:
            words.append(follow["".join(words[-3:])] if rng.random() < 0.8 else rng.choice("abcd"))
        return " ".join(words)

    rows = [(i, text(300)) for i in range(100)] + [(1000, text(300)), (1000, " ".join(rng.choices("abcd", k=300))), (None, "a b c")]
    texts = suffix_tree.hashed_texts(spark.createDataFrame(rows, "doc_id bigint, text string"))
    tree = suffix_tree.train(texts.filter("doc_id < 100"))
    # After three known words the next is right in 85 of 100 places: 0.27 a word, against 0.6 for a guess among four.
    held_out, noise = sorted((r.score for r in suffix_tree.score(texts.filter("doc_id = 1000"), tree).collect()), reverse=True)
    assert held_out > -0.37 * 300 and noise < held_out - 100
    assert [r.n_tokens for r in suffix_tree.score(texts.filter("doc_id IS NULL"), tree).collect()] == [4]
    assert suffix_tree.score(texts.limit(0), suffix_tree.train(texts.limit(0))).count() == 0


def test_word_hashes_of_many_texts(spark):
    rng = random.Random(6)
    # Made-up texts, more than are split at once.
    texts = [None, "", " \t", "\u00a0Å b\x0bC\x1cd"] + [" " * (i % 3) + " ".join(rng.choices(["Ab", "ß", "c.", "D\n"], k=i % 7)) for i in range(2300)]
    rows = suffix_tree.hashed_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = [*(texts[row.doc_id] or "").encode().lower().split(), b""]
        assert np.frombuffer(row.words, np.uint64).tolist() == [xxhash.xxh64_intdigest(w) for w in words]


def test_suffix_tree_handles_few_tokens_at_once():
    batch = pa.record_batch({"words": pa.array([bytes(8 * 1000)] * 2000, pa.binary())})
    sizes = [len(x) - 1 for _, _, x in suffix_tree._chunks(iter([batch]))]
    assert sum(sizes) == 2_000_000 and max(sizes) <= 1 << 19


def test_suffix_tree_grows_past_three_words_and_ends(spark):
    rng = random.Random(4)
    follow = {f"{i:05b}": rng.choice("01") for i in range(32)}

    def text(n):
        words = rng.choices("01", k=5)
        while len(words) < n:
            words.append(follow["".join(words[-5:])] if rng.random() < 0.9 else rng.choice("01"))
        return " ".join(words)

    # Made-up words: the next one depends on the last five. The second text is the same passage in every row.
    passage = " ".join(f"w{i}" for i in range(40))
    for rows, lengths in (([(i, text(400)) for i in range(100)], range(5, 9)), ([(i, passage) for i in range(50)], range(1, 3))):
        texts = suffix_tree.hashed_texts(spark.createDataFrame(rows, "doc_id bigint, text string"))
        assert suffix_tree.train(texts).depth in lengths


def test_toxicity_finds_unseen_spellings(spark, texts):
    clean = [t for t in texts if t and len(t) < 5000]
    # "zzgrumble" and its variants stand for insults in these made-up texts.
    rows = [(i, t, 0) for i, t in enumerate(clean)]
    rows += [(1000 + i, f"{t[:60]} zzgrumble{end} {t[60:]} zzgrumbles", 1) for i, (t, end) in enumerate(zip(clean, "abcdef" * 9))]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    asked = [clean[0], clean[1] + " zzgrumbled", "", None]
    scores = [r[0] for r in spark.createDataFrame([(t,) for t in asked], "text string").coalesce(1)
              .select(toxicity.toxicity_column(model, F.col("text"))).collect()]
    assert scores[0] < 0.5 < scores[1] and scores[2:] == [0, 0]
    assert model.vectors.size == toxicity.BUCKETS  # one number per n-gram reaches Spark's driver
    none = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic").limit(0))
    assert table.filter(toxicity.toxicity_column(none, F.col("text")).between(0, 1)).count() == table.count()


def test_toxicity_scores_whole_texts():
    # "grim vole" stands for an insult in this made-up text; both words occur apart before.
    text = "the grim sky over a town where one vole slept until noon then came grim vole"

    def words_seen(text):
        words = toxicity.text_words(text.encode())
        at, counts = toxicity.passages(np.array([hash(w) for w in words]))
        return [{words[i] for i in row[use]} for row, use in zip(at, counts)]

    assert any({b"grim", b"vole"} <= passage for passage in words_seen(text))
    unspaced = "".join(chr(0x4E00 + i) for i in range(500))
    rows = {g for w in toxicity.text_words(unspaced.encode()) for g in toxicity.ngrams(w)}
    assert all(zlib.crc32(unspaced[i:i + 5].encode()) % toxicity.BUCKETS in rows for i in range(496))


def test_quality_separates_held_out_junk(spark, texts):
    clean = [t for t in texts if t and len(t) < 5000]
    rows = [(i, t, 1) for i, t in enumerate(clean)] + [(500 + i, t.upper().replace(" ", "!! "), 0) for i, t in enumerate(clean)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.fit(table.select("doc_id", "text"), table.select("doc_id", "quality").filter("doc_id % 4 > 0"))
    judged = table.filter("doc_id % 4 = 0").select("quality", quality.quality_column(model, F.col("text")).alias("s")).collect()
    assert all((r.s >= 0.5) == bool(r.quality) for r in judged)
    odd = spark.createDataFrame([("",), (None,)], "text string").select(quality.quality_column(model, F.col("text")).alias("s"))
    assert odd.filter("s BETWEEN 0 AND 1").count() == 2


def test_mixture_meets_its_target(spark, no_docs):
    sizes = {"big": 600, "mid": 120, "small": 30, None: 30}
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string").withColumn("n", F.lit(10))
    mixed = mixing.mix_sources(docs, F.col("n"), max_epochs=3.0, block_tokens=1000).collect()
    uses = Counter(r.doc_id for r in mixed)
    assert set(uses) == set(range(len(rows))) and max(uses.values()) == 3
    per_source = Counter(r.source for r in mixed)
    assert per_source["big"] == 600 and per_source["small"] == per_source[None] == pytest.approx(90, abs=1)
    blocks = Counter(r.mix_block for r in mixed)
    assert max(blocks.values()) - min(blocks.values()) <= 8
    sources = mixing.source_tokens(docs, "source", F.col("n"))
    weights = [r.weight for r in mixing.mixture_weights(sources, mixing.find_exponent(sources, entropy=0.9)).collect()]
    assert -sum(w * math.log(w) for w in weights) / math.log(4) == pytest.approx(0.9, abs=1e-4)
    halved = mixing.mix_sources(docs, F.col("n"), entropy=0.9, budget=3900.0)
    assert halved.agg(F.sum("n")).first()[0] == pytest.approx(3900, abs=40)
    assert mixing.mix_sources(no_docs, F.col("n"), max_epochs=2.0).count() == 0


def test_mixture_shuffles_documents_once(docs):
    mixed = mixing.mix_sources(docs, mixing.word_count(F.col("text")), max_epochs=2.0)
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
