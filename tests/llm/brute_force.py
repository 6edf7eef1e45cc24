"""Brute-force, single-machine reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from itertools import combinations, groupby

import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def tokenize_lowercase(text: str | None) -> list[str]:
    return WORD_PATTERN.findall((text or "").encode().lower().decode())


def ngrams(items, n: int) -> list:
    return [items[start : start + n] for start in range(len(items) - n + 1)]


def unigram_scores(
    train_texts: list[str | None], eval_texts: list[str | None]
) -> list[tuple[int, int, float]]:
    """Return the token count, in-vocabulary token count and add-one smoothed log10 probability of each eval text."""
    counts = Counter(
        token for text in train_texts for token in [*tokenize_lowercase(text), None]
    )
    total = counts.total() + len(counts) + 1
    freqs_per_text = [
        [counts[token] for token in [*tokenize_lowercase(text), None]]
        for text in eval_texts
    ]
    return [
        (
            len(freqs),
            sum(c > 0 for c in freqs),
            sum(math.log10((c + 1) / total) for c in freqs),
        )
        for freqs in freqs_per_text
    ]


def remove_repeated_spans(
    texts: list[str | None], min_length: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Remove duplicate substrings of at least `min_length` bytes and return each text's kept bytes and removed spans."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        xxhash.xxh3_128_intdigest(window)
        for content in encoded_texts
        for window in ngrams(content, min_length)
    )
    results = []
    for content in encoded_texts:
        removal_mask = bytearray(len(content))
        for start, window in enumerate(ngrams(content, min_length)):
            if counts[xxhash.xxh3_128_intdigest(window)] > 1:
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(content)), removal_mask.__getitem__
            )
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results.append((kept_bytes, [(span[0], span[-1] + 1) for span in spans]))
    return results


def simhash(text: str | None) -> int:
    words = tokenize_lowercase(text)
    shingles = ngrams(words, 4) or [words] * bool(words)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_groups(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset[int]]:
    groups = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in groups[left]:
            merged_group = groups[left] | groups[right]
            groups |= dict.fromkeys(merged_group, merged_group)
    return groups


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, code points in words, symbols, duplicate lines and words in repeated trigrams."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = ngrams(tuple(words), 3)
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = tuple(re.findall(r"[^\W_]+", (text or "").lower()))
    return set(ngrams(words, 5) or [words] * bool(words))


def levenshtein(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_item != right_item),
                )
            )
    return row[-1]
