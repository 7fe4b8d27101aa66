"""Operators on texts against plain versions of the same rules."""

from __future__ import annotations

import re

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from maintspend.llm import contamination, licenses, line_dedup, personal_data, simhash


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def test_simhash_groups_equal_brute_force(docs, no_docs, texts):
    def bits(text):
        words = spaced(text)
        shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [bits(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (p, g) for i, (p, g) in enumerate(zip(prints, group))}
    assert simhash.near_duplicate_groups(no_docs).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4, 6])
def test_near_pairs_are_complete_and_unique(spark, distance):
    base = 0x9E3779B97F4A7C15 - 2 ** 63
    prints = sorted({base} | {base ^ sum(1 << (7 * i + 11 * k) % 63 for k in range(i % 8)) for i in range(60)})
    got = [tuple(r) for r in simhash.near_pairs(spark.createDataFrame([(p,) for p in prints], "fp bigint"), distance).collect()]
    wanted = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2 ** 64).bit_count() <= distance}
    assert len(got) == len(wanted) and set(got) == wanted


def test_repeated_lines_equal_brute_force(docs, no_docs, texts):
    seen, wanted = [], set()
    for i, text in enumerate(texts):
        for k, line in enumerate((text or "").split("\n")):
            words = line.strip().lower().split(" ")
            if line.strip():
                groups = {tuple(words[j:j + 5]) for j in range(len(words) - 4)} or {tuple(words)}
                if any(len(groups & s) >= 0.8 * len(groups | s) for s in seen):
                    wanted.add((i, k))
                seen.append(groups)
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == wanted and wanted
    cut = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert len(cut) == len(texts)
    for i, text in enumerate(texts):
        kept = [line for k, line in enumerate((text or "").split("\n")) if (i, k) not in wanted]
        assert cut[i].text == (None if text is None else "\n".join(kept)) and cut[i].n == i
    assert line_dedup.remove_repeated_lines(no_docs).count() == 0


def test_repeated_lines_read_texts_twice(spark, docs, texts):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    line_dedup.repeated_lines(docs.select("doc_id", counted("text").alias("text"))).collect()
    assert read.value == 2 * len(texts)  # for the different lines, and for the places to return


def test_marked_rows_hold_all_wanted_and_few_others(spark):
    rare = spark.range(200_000).select("id", F.shiftleft(F.xxhash64("id"), 14).alias("token"))  # alike in their lowest bits, as rare groups are
    got = line_dedup._marked(rare, "token", rare.filter("id % 20 = 0").select("token"))
    assert got.columns == ["id", "token"] and got.filter("id % 20 = 0").count() == 10_000 and got.count() < 10_500


def test_contamination_equals_brute_force(spark, docs, no_docs, texts):
    long = plain(texts[3] + " " + texts[4])
    items = [(1, " ".join(long[2:20])), (2, "Word"), (10, " ".join(plain(texts[9])[:13])), (3, None), (4, "..."),
             (None, "word"), (5, " ".join(long[2:20]))]
    windows = {}
    for item, text in items:
        words = plain(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(item)
    tests = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r.doc_id: r for r in contamination.find_contamination(docs, tests).collect()}
    for i, text in enumerate(texts):
        words, hit, found = plain(text), set(), set()
        for window, owners in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= owners
        assert (got[i].n_words, got[i].n_hit) == (len(words), len(hit))
        assert got[i]["items"] == sorted(str(x) for x in found if x is not None)
    assert contamination.find_contamination(no_docs, tests).count() == 0
    assert contamination.find_contamination(docs, tests.limit(0)).filter("n_hit > 0").count() == 0


def test_moved_words_are_near_matches(spark):
    words = [f"w{i}" for i in range(13)]
    changed = " ".join(words[:6] + ["added"] + words[6:])
    docs = spark.createDataFrame([(1, changed)], "doc_id bigint, text string")
    row = contamination.find_contamination(docs, spark.createDataFrame([(7, " ".join(words))], "item_id int, text string")).first()
    assert (row.n_hit, row["items"], row.near_items) == (0, [], ["7"])


def test_personal_data_spans(spark):
    # Made-up addresses and numbers; card and account numbers only have valid checksums.
    cases = {
        "": [], None: [], "a@b": [], "x a.b@c.de, q@r.st": ["email:2:10", "email:12:18"],
        "é 1.2.3.4.5.6.7.8 300.1.1.1": ["ip:2:9", "ip:10:17"],
        "pay 4111 1111-1111 1111 or 4111111111111112": ["card:4:23"],
        "call +1 (234) 555-0000 now": ["phone:5:22"],
        "transfer to GB82 WEST 1234 5698 7654 32": ["account:12:39"],
        "IBAN AT61 1904 3002 3457 3201 BIC: X": ["account:5:29"],
        "AT61 1904 3002 3457 3201 BE68 5390 0754 7034 EUR": ["account:0:24", "account:25:44"],
        "ssn 123-45-6789 but 123-45-6780-1": ["national_id:4:15"], "123-45-6789": [],
        "a@b.c_d@e.f": ["email:0:5", "email:5:11"],
        "1" * 100_000 + "@": [],
    }
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(cases)], "doc_id int, text string, _row string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(rows).collect()}
    for i, wanted in enumerate(cases.values()):
        assert [f"{s.kind}:{s.start}:{s.end}" for s in found[i].personal_data] == wanted
        assert found[i]["_row"] == "x"


def test_license_notices(spark, no_docs):
    rows = [(1, "Foo bar.\nReleased under the MIT License."), (2, "licensed under the new GNU General Public License version 3"),
            (3, None), (4, "all rights"), (5, "Licensed under CC BY-NC 4.0. All rights reserved. ALL RIGHTS RESERVED")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.license, r.start_word, r.end_word) for r in found) == [
        (1, "MIT", 2, 7), (2, "GPL-3.0", 0, 10), (5, "CC-BY-NC-4.0", 0, 7), (5, "reserved", 7, 10), (5, "reserved", 10, 13)]
    assert licenses.find_licenses(no_docs).count() == 0


def test_license_texts_and_versions(spark):
    cases = {
        "licensed under the GNU General Public License, version 2": ["GPL-2.0"],
        "licensed under the GNU General Public License": ["GPL"],
        "Licensed under CC BY 3.0": ["CC-BY"], "Licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\nThe above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software.": ["MIT"],
        "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public "
        "License as published by\n# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any "
        "later version.": ["GPL-2.0"],
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) "
        "any later version.": ["LGPL-2.1"],
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id bigint, text string")
    found = licenses.find_licenses(docs).collect()
    assert [[r.license for r in found if r.doc_id == i] for i in range(len(cases))] == list(cases.values())


def test_near_copies_with_repeated_or_missing_ids_stay_once(spark, texts):
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (3, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()]
    assert len(kept) == 3 and set(kept) == {(1, texts[0]), (None, texts[1]), (3, texts[2])}
