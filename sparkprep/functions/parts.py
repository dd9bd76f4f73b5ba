"""Large values made inside Python workers, handed on in parts of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

V = TypeVar("V")

PART_BYTES = 4_000_000


def in_parts(values: Iterable[V], size: Callable[[V], int], most: int = PART_BYTES) -> Iterator[list[V]]:
    """The values in order, in lists that end once they hold ``most`` bytes, so that a worker never holds those of a whole batch."""
    part, held = [], 0
    for value in values:
        part.append(value)
        held += size(value)
        if held >= most:
            yield part
            part, held = [], 0
    if part:
        yield part
