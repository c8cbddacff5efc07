"""Bring the lists of two JSON documents into the same order."""

from __future__ import annotations

import json
from collections import Counter, defaultdict, deque

# Stands where only the other document has an element.
ABSENT = "\u0000absent"


def _pairs_by_content(one: list, other: list) -> dict[int, int]:
    """Places of equal elements; repeated ones are paired in order."""
    places = defaultdict(deque)
    for j, element in enumerate(other):
        places[json.dumps(element, sort_keys=True)].append(j)
    found = {}
    for i, element in enumerate(one):
        same = places[json.dumps(element, sort_keys=True)]
        if same:
            found[i] = same.popleft()
    return found


def _telling_values(elements: list, left: list[int]) -> dict[tuple, int]:
    """Fields and values that a single one of the left elements has."""
    seen = defaultdict(list)
    for i in left:
        for field, value in elements[i].items() if isinstance(elements[i], dict) else ():
            if isinstance(value, (str, int, float)) and value not in ("", 0, False):
                seen[field, str(value)].append(i)
    return {key: places[0] for key, places in seen.items() if len(places) == 1}


def pair_elements(one: list, other: list) -> dict[int, int]:
    """Which element of ``other`` stands for each of ``one``.

    Equal elements come first, then objects that share the most values which tell
    them apart from the rest of their list.  What is left is paired in order.
    """
    found = _pairs_by_content(one, other)
    taken = set(found.values())
    left, right = [i for i in range(len(one)) if i not in found], [j for j in range(len(other)) if j not in taken]
    told, told_other = _telling_values(one, left), _telling_values(other, right)
    votes = Counter((i, told_other[key]) for key, i in told.items() if key in told_other)
    for (i, j), _ in sorted(votes.items(), key=lambda vote: (-vote[1], vote[0])):
        if i not in found and j not in taken:
            found[i] = j
            taken.add(j)
    left, right = [i for i in left if i not in found], [j for j in right if j not in taken]
    return found | dict(zip(left, right))


def align(one, other) -> tuple:
    """Both values with their lists in the order of ``one``, at every depth.

    Elements that only one side has face ``ABSENT``; those of ``other`` come last.
    """
    if isinstance(one, dict) and isinstance(other, dict):
        shared = {key: align(one[key], other[key]) for key in one.keys() & other.keys()}
        return ({key: shared[key][0] if key in shared else value for key, value in one.items()},
                {key: shared[key][1] if key in shared else value for key, value in other.items()})
    if isinstance(one, list) and isinstance(other, list) and one and other:
        found = pair_elements(one, other)
        rows = [align(element, other[found[i]]) if i in found else (element, ABSENT) for i, element in enumerate(one)]
        taken = set(found.values())
        rows += [(ABSENT, element) for j, element in enumerate(other) if j not in taken]
        return [a for a, _ in rows], [b for _, b in rows]
    return one, other


def align_texts(one: str | None, other: str | None) -> tuple[str | None, str | None]:
    """``align`` for JSON texts; without two lists to bring in order they stay as they are."""
    if not one or not other or "[" not in one or "[" not in other:
        return one, other
    return tuple(json.dumps(side, ensure_ascii=False) for side in align(json.loads(one), json.loads(other)))
