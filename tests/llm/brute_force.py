"""Brute-force reference implementations of the corpus operators."""

from collections import Counter
from itertools import combinations, groupby

from tests.llm.corpora import Document, ascii_lower, words_of


def remove_common_lines(rows: list[Document], min_documents: int = 10) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    doc_frequency = Counter(
        key
        for _, text in rows
        for key in set(map(normalize, (text or "").split("\n")))
        if key
    )
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if doc_frequency[normalize(line)] < min_documents
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def remove_repeated_spans(rows: list[Document], width: int) -> list[tuple]:
    encoded = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[start : start + width]
        for data in encoded
        for start in range(len(data) - width + 1)
    )
    results = []
    for row, data in zip(rows, encoded):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if window_counts[data[start : start + width]] > 1:
                duplicate_mask[start : start + width] = b"\1" * width
        runs = [
            list(run)
            for masked, run in groupby(range(len(data)), duplicate_mask.__getitem__)
            if masked
        ]
        retained_bytes = bytes(
            byte for byte, masked in zip(data, duplicate_mask) if not masked
        )
        results.append((*row, retained_bytes, [(run[0], run[-1] + 1) for run in runs]))
    return results


def shingles(text: str | None, size: int) -> frozenset:
    words = words_of(text)
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
        if words
    )


def meets_jaccard_threshold(
    left: frozenset, right: frozenset, threshold_percent: int
) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= threshold_percent * (
        len(left) + len(right) - overlap
    )


def near_duplicate_groups(
    rows: list[Document], shingle_size: int, threshold_percent: int
) -> list[list[Document]]:
    shingle_sets, labels = [shingles(text, shingle_size) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], threshold_percent
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    return [
        [row for row, label in zip(rows, labels) if label == cluster_id]
        for cluster_id in set(labels)
    ]


def smallest_id(rows: list[Document]) -> int | None:
    return min((doc_id for doc_id, _ in rows if doc_id is not None), default=None)
