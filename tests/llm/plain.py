"""Plain-Python reference implementations of the operators."""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import xxhash

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def digest(values: Iterable, separator: str = "") -> str:
    return hashlib.sha256(separator.join(map(str, values)).encode()).hexdigest()


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(pii_type: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if pii_type == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if pii_type == "card":
            luhn_checksum = sum(digits[::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            return 16 <= len(digits) <= 19 and luhn_checksum % 10 == 0
        return pii_type == "email" or 8 <= len(digits) <= 15

    matches = (
        (pii_type, match)
        for pii_type, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (pii_type, *match.span())
        for pii_type, match in matches
        if is_valid(pii_type, match[0])
    ]


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    text = text or ""
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_overlaps(
    texts: Iterable[str | None], items: Iterable[tuple], size: int = 13
) -> list[tuple[int, list, list]]:
    """Return each text's word count, the word positions covered by matching n-grams, and the matched item ids."""

    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    ngram_index: dict[tuple, set] = {}
    for item_id, text in items:
        if words := tokenize(text):
            for i in range(max(len(words) - size + 1, 1)):
                ngram_index.setdefault(words[i : i + size], set()).add(item_id)

    results = []
    ngram_sizes = set(map(len, ngram_index))
    for words in map(tokenize, texts):
        matches = [
            (i, n)
            for n in ngram_sizes
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        item_ids = {
            str(item)
            for i, n in matches
            for item in ngram_index[words[i : i + n]]
            if item is not None
        }
        results.append(
            (
                len(words),
                sorted({i + offset for i, n in matches for offset in range(n)}),
                sorted(item_ids),
            )
        )
    return results


def simhash(text: str | None, size: int = 4) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))]
        if words
        else []
    )
    bit_columns = zip(
        *(f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles)
    )
    return int(
        "".join("01"[2 * bits.count("1") > len(shingles)] for bits in bit_columns)
        or "0",
        2,
    )


def find_connected_components(
    fingerprints: Sequence[int], max_distance: int = 4
) -> list[int]:
    """Label each fingerprint with its component's lowest index, linking pairs within the given Hamming distance."""
    roots: dict[int, int] = {}
    for start in range(len(fingerprints)):
        stack = [] if start in roots else [start]
        roots.setdefault(start, start)
        while stack:
            current = fingerprints[stack.pop()]
            for i, other in enumerate(fingerprints):
                if (
                    i not in roots
                    and ((current ^ other) % 2**64).bit_count() <= max_distance
                ):
                    roots[i] = start
                    stack.append(i)
    return [roots[i] for i in range(len(fingerprints))]
