"""Hiding small counts of a table with totals so that none can be worked out.

The numbers of such a table balance like flows in a network: what the grand
total brings in passes through the rows, the cells and the columns and returns.
Someone who knows the shown numbers can change hidden ones only around a ring
of them, adding one along it and taking one where the ring runs backwards.  So a
hidden number is safe if a ring passes through it, for then the shown numbers
also fit a table with another value in its place.
"""

from __future__ import annotations

from collections import deque

#: Names of the nodes that stand for all rows and all columns.
ALL_ROWS, ALL_COLUMNS = ("all", "rows"), ("all", "columns")

Place = tuple[str | None, str | None]


def _ends(place: Place) -> tuple[tuple, tuple]:
    """The nodes that a number leads from and to; None stands for all."""
    row, column = place
    if row is None and column is None:
        return ALL_COLUMNS, ALL_ROWS
    return (ALL_ROWS if column is None else ("column", column) if row is None else ("row", row),
            ("row", row) if column is None else ALL_COLUMNS if row is None else ("column", column))


def _ring(place: Place, hidden: dict[tuple, dict[Place, tuple]]) -> set[Place] | None:
    """Hidden numbers on a shortest ring through ``place``, if there is one.

    ``hidden`` holds for each node the numbers that lead on from it, with the node
    they lead to.
    """
    for start, end in (_ends(place), _ends(place)[::-1]):
        if place not in hidden[start]:
            continue  # a zero cannot be lowered
        came, todo = {end: None}, deque([end])
        while todo and start not in came:
            node = todo.popleft()
            for step, after in hidden[node].items():
                if step != place and after not in came:
                    came[after] = (node, step)
                    todo.append(after)
        if start in came:
            ring, node = {place}, start
            while came[node]:
                node, step = came[node]
                ring.add(step)
            return ring
    return None


def hidden_places(counts: dict[Place, int], least: int) -> set[Place]:
    """Which numbers of a table to hide.

    ``counts`` holds every cell (row, column) and every total, where None stands
    for all rows or columns.  Numbers from 1 to ``least`` - 1 are hidden, and of the
    others only such as are needed: with any one of them shown, some hidden
    number could be computed.
    """
    small = {place for place, n in counts.items() if 0 < n < least}
    if not small:
        return set()
    hidden: dict[tuple, dict[Place, tuple]] = {node: {} for place in counts for node in _ends(place)}
    for place, n in counts.items():
        start, end = _ends(place)
        hidden[start][place] = end
        if n:
            hidden[end][place] = start
    # With everything hidden a ring runs through every number: its cell, row and
    # column total, and the grand total.  Others are then shown one by one, totals
    # and large counts first, as long as every small one keeps a ring.
    kept, rings = set(counts), {place: _ring(place, hidden) for place in small}
    for place in sorted(set(counts) - small, key=lambda p: (-(p[0] is None) - (p[1] is None), -counts[p], str(p))):
        ways = {node: hidden[node].pop(place) for node in _ends(place) if place in hidden[node]}
        found = {other: _ring(other, hidden) for other, ring in rings.items() if place in ring}
        if None in found.values():
            for node, way in ways.items():
                hidden[node][place] = way
        else:
            rings.update(found)
            kept.discard(place)
    return kept
