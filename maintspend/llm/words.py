"""Splitting texts into words, alike in every operator of this package.

Texts are handled as UTF-8 bytes: ``bytes.lower`` and ``bytes.split`` touch
ASCII letters and ASCII white space only, whatever the language of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every byte that is no ASCII digit or letter and not part of a multi-byte
# character becomes a space; A-Z become a-z.
_ALPHANUMERIC = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)


def spaced_words(text: bytes) -> list[bytes]:
    """Lower-cased words between white space, punctuation included."""
    return text.lower().split()


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters and digits, punctuation dropped."""
    return text.translate(_ALPHANUMERIC).split()


def byte_texts(texts: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow column as UTF-8 bytes, one at a time; null reads as empty."""
    for value in texts.cast(pa.large_binary()):
        yield value.as_py() or b""


def held_out(doc_id, folds: int, fold: int):
    """Whether a document belongs to the held-out fold: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def balanced_sample(docs: DataFrame, labels: DataFrame, id_col: str, label_col: str, per_class: int) -> DataFrame:
    """Labelled documents for training: at most ``per_class`` with label 1 and as many with label 0.

    The ids are chosen by their hash from ``labels`` alone, so only the texts of
    the sample are read further. Rows with other labels or none are left out.
    """
    chosen = [labels.filter(F.col(label_col) == label).select(id_col, label_col)
              .orderBy(F.xxhash64(id_col), id_col).limit(per_class) for label in (0, 1)]
    return docs.join(F.broadcast(chosen[0].union(chosen[1])), id_col)
