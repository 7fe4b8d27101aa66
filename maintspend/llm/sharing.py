"""Handing models and lookup tables to tasks."""

from __future__ import annotations

from types import SimpleNamespace
from typing import Any


def shared(value: Any) -> SimpleNamespace:
    """``value`` under ``.value``, to be captured by a function that runs in tasks.

    Spark broadcasts functions above a megabyte with all they capture. Unlike a
    broadcast variable of its own, that also works for objects whose classes the
    workers can't import.
    """
    return SimpleNamespace(value=value)
