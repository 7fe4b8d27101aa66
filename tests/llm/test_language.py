"""Language identification on made-up languages, and the query over whole tables."""

from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from maintspend.llm import language, queries

SYLLABLES = {"aa": ["tha", "ing", "er", "ou", "wh"], "bb": ["sch", "ung", "ei", "zu", "ö"], "cc": ["щи", "ско", "го", "ый", "да"]}


def speech(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def rows(count: int) -> list[tuple]:
    rng = random.Random(4)
    langs = ["aa", "bb", "cc"]
    return [(i, speech(rng, langs[i % 3], rng.randint(8, 60)).title(), langs[i % 3], "x", 0.5) for i in range(count)]


def identified(spark, model, texts):
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").coalesce(1)
    return [tuple(r.found) for r in table.select("i", language.language_column(model, F.col("text")).alias("found")).orderBy("i").collect()]


def test_finds_languages_of_unseen_texts(spark):
    docs = spark.createDataFrame(rows(150) + [(900, "tha ing", None, "x", 0.0), (901, None, "aa", "x", 0.0), (None, "zu", "cc", "x", 0.0)],
                                 "doc_id bigint, text string, lang string, gram string, n double")
    model = language.fit(docs.union(docs))
    assert sorted(model.languages) == ["aa", "bb", "cc"]
    rng = random.Random(8)
    asked = [speech(rng, lang, n) for lang in SYLLABLES for n in (3, 40, 60_000)]
    got = identified(spark, model, asked)
    assert [lang for lang, _ in got] == [lang for lang in SYLLABLES for _ in range(3)]
    assert all(0.5 < score <= 1 for _, score in got)
    none = identified(spark, model, [None, "", " \n", "12 + 3 = 15!", "½ ²", "_"])
    assert none == [("und", 0.0)] * 6
    assert all(lang in SYLLABLES and 0 <= score <= 1 for lang, score in identified(spark, model, ["a", "日本", "\U0001d4d0"]))


def test_without_training_texts_nothing_is_known(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert identified(spark, language.fit(empty), ["tha", None]) == [("und", 0.0), ("und", 0.0)]


def test_more_languages_than_a_mask_has_bits(spark):
    # 70 made-up languages, each with one word of its own.
    docs = spark.createDataFrame([(100 * i + k, chr(0x4E00 + 9 * i) * 3 + chr(0x4E01 + 9 * i), f"l{i:02}") for i in range(70) for k in range(3)],
                                 "doc_id bigint, text string, lang string")
    asked = [chr(0x4E00 + 9 * i) * 3 + chr(0x4E01 + 9 * i) for i in (0, 33, 69)]
    assert [lang for lang, _ in identified(spark, language.fit(docs), asked)] == ["l00", "l33", "l69"]


def test_pieces_of_a_long_text_lose_no_ngram(monkeypatch):
    text = speech(random.Random(1), "bb", 300)
    whole = np.concatenate([keys for keys, _ in language._pieces([text])])
    monkeypatch.setattr(language, "_AT_ONCE", 50)
    parts = list(language._pieces(["", text, None, "ö"]))
    keys, owners = (np.concatenate(x) for x in zip(*parts))
    assert len(parts) > 5 and (keys[owners == 1] == whole).all() and (owners == 3).sum() == 1


def test_query_predicts_every_document_and_learns_from_two_thirds(spark, tmp_path):
    docs = rows(240)
    # Labels of the held-out third are wrong on purpose: they must not be learned.
    fold = [zlib.crc32(str(r[0]).encode()) % 3 for r in docs]
    told = [(i, t, "zz" if f == 1 else lang) for (i, t, lang, *_), f in zip(docs, fold)] + [(999, None, "aa")]
    spark.createDataFrame(told, "doc_id bigint, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_languages(spark, str(tmp_path))
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == 241 and got[999].lang_pred == "und"
    assert all(got[r[0]].held_out == (f == 1) and got[r[0]].lang_pred == r[2] for r, f in zip(docs, fold))
