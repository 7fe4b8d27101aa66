"""Licence notices in texts: candidates by winnowed fingerprints, confirmed by alignment.

Every template is cut into overlapping groups of words; of each window of
neighbouring groups the one with the smallest hash is kept, and an inverted
index leads from these fingerprints to their places in the templates. A document
that has one of them gets its words around that place aligned with the template
in a narrow band, which tells how much of the template is there and where.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maintspend.llm.sharing import shared
from maintspend.llm.words import byte_texts, plain_words

_GNU = "under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
_PROGRAM = "This program is free software: you can redistribute it and/or modify it " + _GNU
_LIBRARY = "This library is free software; you can redistribute it and/or modify it " + _GNU
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_CC = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")

# Notices, file headers and texts by which documents state their licence. Names
# without a version are for notices that give none or another one.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    "Apache": "Licensed under the Apache License",
    "MIT": (
        "Released under the MIT License", "Licensed under the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the Software."""),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": _BSD + """ Neither the name of the copyright holder nor the names of its contributors may be used to endorse
        or promote products derived from this software without specific prior written permission.""",
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
    "MPL": "subject to the terms of the Mozilla Public License",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    **{f"{short}-{version}": (
        f"licensed under the GNU {name}, version {version}", f"GNU {name} Version {version}, {date}",
        _PROGRAM.format(name, version), _LIBRARY.format(name, version),
        f"under the terms of the GNU {name} version {version} as published by the Free Software Foundation")
       for short, name, version, date in (
           ("GPL", "General Public License", "2", "June 1991"), ("GPL", "General Public License", "3", "29 June 2007"),
           ("LGPL", "Library General Public License", "2", "June 1991"),
           ("LGPL", "Lesser General Public License", "2.1", "February 1999"),
           ("LGPL", "Lesser General Public License", "3", "29 June 2007"),
           ("AGPL", "Affero General Public License", "3", "19 November 2007"))},
    "GPL": "licensed under the GNU General Public License",
    "LGPL": "licensed under the GNU Lesser General Public License",
    "AGPL": "licensed under the GNU Affero General Public License",
    **{f"CC-{kind}-4.0": f"Licensed under CC {kind} 4.0" for kind in _CC},
    **{f"CC-{kind}": f"Licensed under CC {kind}" for kind in _CC},
    "reserved": "All rights reserved",
}
# SPDX writes whole versions of the GNU licences with a zero.
NOTICES = {name + ".0" if name.split("-")[0].endswith("GPL") and name[-2:] in ("-2", "-3") else name: text
           for name, text in NOTICES.items()}
_TELLING = {b"lesser", b"library", b"affero", b"nc", b"nd", b"sa"}  # words that tell licences of a family apart
MATCH_SCHEMA = "doc_id bigint, license string, coverage double, start_word bigint, end_word bigint"


class TemplateIndex:
    """Templates as word numbers, and the inverted index of their fingerprints.

    ``codes`` are the fingerprints in ascending order, ``places`` the (template,
    position) of each; equal fingerprints stand side by side.
    """

    def __init__(self, templates: Mapping[str, str | tuple[str, ...]], gram: int, window: int):
        self.gram, self.numbers = gram, {}
        texts = [(name, t) for name, given in templates.items() for t in ((given,) if isinstance(given, str) else given)]
        self.names = [name for name, _ in texts]
        self.words = [[self.numbers.setdefault(w, len(self.numbers)) for w in plain_words(t.encode())]
                      for _, t in texts]
        telling = {i for w, i in self.numbers.items() if w in _TELLING or re.fullmatch(rb"v?[0-9]{1,2}", w) and w != b"0"}
        self.telling = [[w for w in words if w in telling] for words in self.words]
        found = sorted((code, t, at) for t, words in enumerate(self.words) for code, at in self._winnow(words, window))
        self.codes = np.array([f[0] for f in found], np.int64)
        self.places = np.array([f[1:] for f in found], np.int64).reshape(-1, 2)

    def grams(self, words: np.ndarray) -> np.ndarray:
        """One number per group of consecutive words; -1 where a word is in no template."""
        n = max(0, len(words) - self.gram + 1)
        codes, known = np.zeros(n, np.int64), np.ones(n, bool)
        for k in range(self.gram):
            codes = codes * len(self.numbers) + words[k:k + n]
            known &= words[k:k + n] >= 0
        return np.where(known, codes, -1)

    def _winnow(self, words: list[int], window: int) -> set[tuple[int, int]]:
        codes = self.grams(np.array(words, np.int64)).tolist()
        ranks = [(xxhash.xxh64_intdigest(c.to_bytes(8, "little")), -i) for i, c in enumerate(codes)]
        kept = {-min(ranks[i:i + window])[1] for i in range(max(1, len(ranks) - window + 1)) if ranks}
        return {(codes[i], i) for i in kept}


def align(template: list[int], words: np.ndarray, diagonal: int, band: int) -> tuple[int, int, int]:
    """Best local alignment at most ``band`` words off the diagonal: matched words, start and end in ``words``."""
    best, above = (0, 0, 0, 0), [(0, 0, 0)] * (2 * band + 2)
    for i, wanted in enumerate(template):
        row, left = [], (0, 0, 0)
        for b in range(2 * band + 1):
            at = diagonal + i + b - band
            if not 0 <= at < len(words):
                left = (0, 0, 0)
            else:
                score, matched, start = above[b]
                start = start if score else at
                hit = words[at] == wanted
                here = (score + 1, matched + 1, start) if hit else (score - 1, matched, start)
                left = max(here, *((s - 1, m, p) for s, m, p in (above[b + 1], left)))
                left = left if left[0] > 0 else (0, 0, 0)
                best = max(best, (left[0], left[1], left[2], at + 1))
            row.append(left)
        above = row + [(0, 0, 0)]
    return best[1:]


def find_licenses(docs: DataFrame, templates: Mapping[str, str | tuple[str, ...]] = NOTICES, id_col: str = "doc_id",
                  text_col: str = "text", gram: int = 3, window: int = 3, band: int = 3,
                  min_coverage: float = 0.8) -> DataFrame:
    """Every place in ``docs`` where at least ``min_coverage`` of a template's words stand in order.

    Returns ``doc_id``, ``license``, ``coverage`` and the word positions
    ``start_word`` to ``end_word`` (exclusive), one row per place and template.
    A template is found wherever ``gram + window - 1`` of its words in a row are
    unchanged (all of them if it is shorter); templates of fewer than ``gram``
    words can't be found. Version numbers and other words that tell licences of a
    family apart must all be there, whatever the coverage. A licence can have
    several templates. Where several templates fit the same words, the one with
    the most of its words there is reported. Null and empty texts match nothing; repeated rows
    are reported as often as they occur.
    """
    index = shared(TemplateIndex(templates, gram, window))

    def best_matches(words: np.ndarray) -> Iterator[tuple[str, float, int, int]]:
        """Of templates that overlap in the text, the one with the most words found, then the best covered."""
        kept = None
        for found in sorted(matches(words), key=lambda m: m[2:]):
            if kept and found[2] >= kept[3]:
                yield kept[:4]
                kept = None
            kept = max(kept or found, found, key=lambda m: (m[4], m[1]))
        if kept:
            yield kept[:4]

    def matches(words: np.ndarray) -> Iterator[tuple[str, float, int, int, int]]:
        """Name, coverage, start, end and number of words found."""
        known = index.value
        codes = known.grams(words)
        at = np.flatnonzero(np.isin(codes, known.codes))
        lo, hi = (np.searchsorted(known.codes, codes[at], side=s) for s in ("left", "right"))
        starts = sorted({(int(t), int(p - offset)) for p, a, b in zip(at, lo, hi) for t, offset in known.places[a:b]})
        last = None
        for template, diagonal in starts:
            wanted = known.words[template]
            width = min(band, (len(wanted) - 1) // 2)  # so that short notices side by side stay apart
            if last and last[0] == template and diagonal - last[1] <= width:
                continue  # the same place, seen through another fingerprint
            last = template, diagonal
            matched, start, end = align(wanted, words, diagonal, width)
            if matched >= min_coverage * len(wanted) and set(known.telling[template]) <= set(words[start:end].tolist()):
                yield known.names[template], matched / len(wanted), start, end, matched

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = index.value.numbers.get
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1))):
                words = plain_words(text)
                numbers = np.fromiter((number(w, -1) for w in words), np.int64, len(words))
                rows += [(doc_id, *m) for m in best_matches(numbers)]
            columns = list(zip(*rows)) or [()] * 5
            kinds = pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  names=["doc_id", "license", "coverage", "start_word", "end_word"])

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(scan, MATCH_SCHEMA)
