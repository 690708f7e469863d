"""Brute-force reference implementations of the library's Spark algorithms."""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable
from itertools import combinations
from os.path import commonprefix


def differs_by_first_char_edit(a: str, b: str) -> bool:
    prefix_len = len(commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def normalize_text(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text.lower())
    return re.sub(
        r"\s+", " ", "".join(c for c in decomposed if unicodedata.category(c)[0] != "M")
    )


def groups(nodes: Iterable, edges: Iterable[tuple]) -> dict[object, frozenset]:
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def count_itemsets(baskets: Iterable[set], sizes: Iterable[int]) -> Counter:
    return Counter(
        s for size in sizes for b in baskets for s in combinations(sorted(b), size)
    )
