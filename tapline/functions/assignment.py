"""Best pairing of a few names, as one exact assignment problem."""

from __future__ import annotations


def edits(a: str, b: str) -> int:
    """Characters to insert, delete or replace between two names."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def cheapest(costs: list[list[int]]) -> list[int]:
    """A different column for each row with the least sum of costs; there must be as many columns as rows.

    Rows join one by one, each by the cheapest chain of changes to earlier rows.
    """
    n, m = len(costs), len(costs[0]) if costs else 0
    row_price, column_price, owner = [0] * n, [0] * m, [None] * m
    for new in range(n):
        best, came_from, done = [None] * m, [None] * m, set()
        row, last = new, None
        while row is not None:
            for j in range(m):
                if j not in done:
                    rest = costs[row][j] - row_price[row] - column_price[j]
                    if best[j] is None or rest < best[j]:
                        best[j], came_from[j] = rest, last
            nearest = min((j for j in range(m) if j not in done), key=lambda j: best[j])
            step = best[nearest]
            row_price[new] += step
            for j in range(m):
                if j in done:
                    row_price[owner[j]] += step
                    column_price[j] -= step
                else:
                    best[j] -= step
            done.add(nearest)
            last, row = nearest, owner[nearest]
        while last is not None:
            before = came_from[last]
            owner[last] = new if before is None else owner[before]
            last = before
    return [owner.index(i) for i in range(n)]


def pair_names(missing: list[str], fits: dict[str, set[str]]) -> dict[str, str | None]:
    """A different new name for each missing one, or None.

    ``fits`` tells which missing names each new one may stand for.  The most
    pairs win, then the fewest edits between lower-cased names, then the
    smallest new names in the order of the missing ones.
    """
    missing, new = sorted(missing), sorted(fits)
    scale = len(new) + 1
    place = [scale ** (len(missing) - 1 - i) for i in range(len(missing))]
    whole = scale ** len(missing)
    unpaired = whole * (1 + sum(max(len(m), *map(len, new), 1) for m in missing)) if new else 1
    costs = [[edits(m.lower(), n.lower()) * whole + j * place[i] if m in fits[n] else unpaired * (len(missing) + 2) for j, n in enumerate(new)]
             + [unpaired + len(new) * place[i]] * len(missing) for i, m in enumerate(missing)]
    return {m: new[j] if j < len(new) else None for m, j in zip(missing, cheapest(costs))}
