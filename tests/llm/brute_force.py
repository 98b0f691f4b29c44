"""Brute-force Python reference implementations of the operators."""

import os
import re
from collections import Counter
from collections.abc import Callable, Hashable, Iterable
from functools import cache
from itertools import combinations

import numpy as np
import xxhash
from tokenizers import Tokenizer


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(sequence: list, width: int) -> list[tuple]:
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def find_repeated_positions(texts: list[list[str]], width: int) -> list[set[int]]:
    """Return each text's word positions covered by an n-gram repeated anywhere in the corpus."""
    counts = Counter(ngram for text in texts for ngram in sliding_windows(text, width))
    return [
        {
            position
            for start, ngram in enumerate(sliding_windows(text, width))
            if counts[ngram] > 1
            for position in range(start, start + width)
        }
        for text in texts
    ]


def count_hash_bits(features: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes and, for each bit position, how many have that bit set."""
    hashes = np.array(
        [xxhash.xxh64_intdigest(feature.encode(), 42) for feature in features],
        np.uint64,
    )
    return hashes, (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).sum(axis=0)


def simhash(text: str | None, width: int = 3) -> int:
    tokens = words(ascii_lower(text))
    shingles = sliding_windows(tokens, min(width, len(tokens))) if tokens else []
    hashes, bit_counts = count_hash_bits(map(" ".join, shingles))
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def groups[Node: Hashable](
    nodes: Iterable[Node], has_edge: Callable[[Node, Node], bool]
) -> dict[Node, frozenset]:
    """Map each node to its connected component by checking all pairs."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in combinations(list(components), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def edit_distance(source: str, target: str) -> int:
    target_codes = np.array([ord(char) for char in target])
    offsets = np.arange(len(target) + 1)
    row = offsets
    for i, char in enumerate(source, 1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (target_codes != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def token_ids(text: str | None) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 2]


def serialize_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def quality_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(find_repeated_positions([tokens], 5)[0]),
    )


def find_strong_secrets(
    text: str | None, with_names: bool = False
) -> list[tuple[str, int, int]]:
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = {
        "assign": (re.compile(assignment_regex, re.IGNORECASE | re.ASCII), 2, 6),
        "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
        "hex": (re.compile("[0-9a-f]+"), 0, 24),
    }
    spans = [
        (kind, *match.span(0 if with_names else group))
        for kind, (pattern, group, min_length) in patterns.items()
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def measure_contamination(
    texts: list, items: list[tuple], width: int = 13
) -> list[tuple]:
    """Return each text's word count, contaminated word count and matching item IDs."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = {}
    for item_id, text in items:
        for ngram in (
            sliding_windows(tokenize(text), min(width, len(tokenize(text))))
            if tokenize(text)
            else []
        ):
            item_ids_by_ngram.setdefault(ngram, set()).update(
                [] if item_id is None else [str(item_id)]
            )
    results = []
    for tokens in map(tokenize, texts):
        matched_positions, item_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(sliding_windows(tokens, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        results.append((len(tokens), len(matched_positions), tuple(sorted(item_ids))))
    return results
