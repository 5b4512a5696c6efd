"""Brute-force reference implementations of the deduplication operators, for texts keyed and ordered by ascending id."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

from tests.llm.corpora import split


def group_exact_duplicates(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    for text, ids in groups.items():
        for doc_id in ids:
            yield doc_id, ids[0], len(ids), doc_id == ids[0], hashlib.sha256(
                text.encode()
            ).hexdigest()


def count_shingles(text, shingle_size=5):
    words = split(text)
    return Counter(
        tuple(words[start : start + shingle_size])
        for start in range(max(1, len(words) - shingle_size + 1))
    )


def cluster_near_duplicates(texts):
    bags = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in bags}
    for left_id, right_id in combinations(
        sorted(bags, key=lambda doc_id: len(bags[doc_id])), 2
    ):
        if not bags[left_id].keys().isdisjoint(bags[right_id].keys()):
            overlap = (bags[left_id] & bags[right_id]).total()
            if 5 * overlap >= 4 * (
                bags[left_id].total() + bags[right_id].total() - overlap
            ):
                merged = clusters[left_id] | clusters[right_id]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for doc_id, ids in clusters.items()
    ]


def strip_similar_lines(texts, threshold=Fraction(4, 5)):
    seen_word_sets = set()
    for doc_id, text in texts.items():
        lines, removed_indices = text.split("\n"), []
        for index, line in enumerate(lines):
            if words := frozenset(split(line)):
                overlaps = (
                    (len(words & other), len(words) + len(other))
                    for other in seen_word_sets
                )
                if any(
                    overlap and overlap >= threshold * (total_size - overlap)
                    for overlap, total_size in overlaps
                ):
                    removed_indices.append(index)
                seen_word_sets.add(words)
        retained_lines = (
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        yield doc_id, "\n".join(retained_lines), len(lines), removed_indices


def strip_repeated_spans(texts, min_bytes=50):
    seen_windows = set()
    for doc_id, text in texts.items():
        data = text.encode()
        windows, removal_mask = [
            data[start : start + min_bytes]
            for start in range(len(data) - min_bytes + 1)
        ], [0] * len(data)
        for start, window in enumerate(windows):
            if window in seen_windows:
                removal_mask[start : start + min_bytes] = [1] * min_bytes
        seen_windows.update(windows)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
