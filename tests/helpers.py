"""Helpers for comparing results in tests."""

from __future__ import annotations

import datetime as dt
import math


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def rows_equal(actual, expected, rel: float = 1e-9) -> bool:
    """Multisets of rows equal, floats within a relative tolerance."""
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else v
        if isinstance(v, dict):
            return tuple(nested(x) for x in v.values())
        if isinstance(v, (list, tuple)):
            return tuple(nested(x) for x in v)
        return v

    def nested(v):
        v = norm(v)
        return round(v, 6) if isinstance(v, float) else v

    def key(r):
        return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in r)

    a = sorted((tuple(norm(x) for x in r) for r in actual), key=key)
    b = sorted((tuple(norm(x) for x in r) for r in expected), key=key)
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True
