"""Half-open ranges [start, end) in a text."""

from __future__ import annotations

from bisect import bisect_left


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as disjoint ranges in order; touching ranges become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def touches(disjoint: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether [start, end) shares a position with one of the ordered, disjoint ranges."""
    before = bisect_left(disjoint, (end,)) - 1
    return before >= 0 and disjoint[before][1] > start
