"""Naive reference implementations that compute the operators' expected results."""

from collections import Counter, defaultdict
from hashlib import sha256

import xxhash

Rows = list[tuple[int, str]]


def find_exact_duplicate_groups(rows: Rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join(text.encode().split())].append((-len(text), doc_id))
    return sorted(
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            sha256(content).hexdigest(),
        )
        for content, group in groups.items()
        for _, doc_id in group
    )


def simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        frontier = [] if root in components else [root]
        while frontier:
            current = fingerprints[frontier.pop()]
            for doc_id, candidate in fingerprints.items():
                if (
                    doc_id not in components
                    and (current ^ candidate).bit_count() <= max_distance
                ):
                    components[doc_id] = root
                    frontier.append(doc_id)
    return components


def find_repeated_spans(rows: Rows, min_len: int) -> list[tuple]:
    """Return the id, byte length, removed spans and remaining bytes of each row."""
    texts = [text.encode() for _, text in rows]
    counts = Counter(
        text[i : i + min_len] for text in texts for i in range(len(text) - min_len + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removed = [False] * (len(text) + 1)
        for i in range(len(text) - min_len + 1):
            if counts[text[i : i + min_len]] > 1:
                removed[i : i + min_len] = [True] * min_len
        boundaries = [i for i in range(len(removed)) if removed[i] != removed[i - 1]]
        remaining = bytes(
            byte for byte, is_removed in zip(text, removed) if not is_removed
        )
        results.append(
            (doc_id, len(text), list(zip(boundaries[::2], boundaries[1::2])), remaining)
        )
    return sorted(results)


def compute_best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    """Pair up large items, pack the rest by best fit, and return the sorted bin loads."""
    sorted_lengths = sorted(lengths, reverse=True)
    large_items = [length for length in sorted_lengths if 3 * length > capacity]
    loads = []
    small_items = sorted_lengths[len(large_items) :]
    while large_items:
        loads.append(large_items.pop(0))
        if candidates := [
            length for length in large_items if loads[-1] + length <= capacity
        ]:
            large_items.remove(candidates[0])
            loads[-1] += candidates[0]
    for length in small_items:
        if feasible_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(feasible_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)
