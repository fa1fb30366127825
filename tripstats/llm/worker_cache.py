"""What a Python worker keeps from one task to the next.

Spark reuses its Python workers, so an encoder with the words it has seen can serve several
tasks. A worker keeps one such object only: when a task asks for another, the last one and
all its words are freed. Stages of a pipeline thus don't add up in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

_kept: dict[Hashable, object] = {}


def kept(key: Hashable, build: Callable[[], object]):
    """The object that this worker keeps under ``key``, built if it keeps another or none."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = build()
    return _kept[key]
