"""Brute-force reference implementations of the library's distributed algorithms."""

from collections.abc import Iterable


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        current = [i]
        for j, b in enumerate(right, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (a != b))
            )
        previous = current
    return previous[-1]


def component_roots(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
