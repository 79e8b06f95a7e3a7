"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import groupby

import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def find_flagged_spans(flags):
    """Return the half-open spans in which ``flags`` are set."""
    groups = (
        list(group)
        for flag, group in groupby(range(len(flags)), flags.__getitem__)
        if flag
    )
    return [{"start": group[0], "end": group[-1] + 1} for group in groups]


def flag_repeated_windows(sequences, window):
    """Yield a mask per sequence marking the tokens in any window that occurs more than once."""
    ranges = [range(len(tokens) - window + 1) for tokens in sequences]
    counts = Counter(
        hash(s[i : i + window]) for s, starts in zip(sequences, ranges) for i in starts
    )
    for tokens, starts in zip(sequences, ranges):
        flags = bytearray(len(tokens))
        for i in starts:
            if counts[hash(tokens[i : i + window])] > 1:
                flags[i : i + window] = b"\1" * window
        yield flags


def without_repeated_words(rows, window):
    sequences = [tuple(split_words(text)) for _, text in rows]
    for (doc_id, _), tokens, flags in zip(
        rows, sequences, flag_repeated_windows(sequences, window)
    ):
        deduplicated = " ".join(
            word for word, is_repeated in zip(tokens, flags) if not is_repeated
        )
        yield doc_id, len(tokens), sum(flags), find_flagged_spans(flags), deduplicated


def without_repeated_bytes(rows, window):
    sequences = [(text or "").encode() for _, text in rows]
    for (doc_id, _), encoded, flags in zip(
        rows, sequences, flag_repeated_windows(sequences, window)
    ):
        deduplicated = bytes(
            byte for byte, is_repeated in zip(encoded, flags) if not is_repeated
        )
        yield doc_id, len(encoded), sum(flags), find_flagged_spans(flags), deduplicated


def find_maximal_repeats(texts, min_length):
    """Map each substring with differing left and right contexts to its occurrences."""
    occurrences = defaultdict(set)
    for text_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences[text[start:end]].add((text_index, start))

    def chars_differ(positions):
        return (
            len(
                {
                    texts[n][i] if 0 <= i < len(texts[n]) else (n, i)
                    for n, i in positions
                }
            )
            > 1
        )

    return {
        substring: positions
        for substring, positions in occurrences.items()
        if chars_differ((n, i - 1) for n, i in positions)
        and chars_differ((n, i + len(substring)) for n, i in positions)
    }


def contamination(rows, items, window):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - window, 0) + 1 if tokens else 0):
            ngram_index[tokens[start : start + window]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        tokens = tokenize(text)
        flags, item_ids = bytearray(len(tokens)), set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in ngram_index:
                    flags[start : start + length] = b"\1" * length
                    item_ids |= ngram_index[tokens[start : start + length]]
        yield doc_id, len(tokens), sum(flags), find_flagged_spans(flags), sorted(
            item_ids - {None}
        )


def simhash(text, shingle_size=4):
    tokens = split_words(lower_ascii(text))
    starts = range(max(len(tokens) - shingle_size, 0) + 1 if tokens else 0)
    shingles = (" ".join(tokens[start : start + shingle_size]) for start in starts)
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component."""
    components = {}
    for start in sorted(nodes):
        stack = [] if start in components else [start]
        components.setdefault(start, start)
        while stack:
            node = stack.pop()
            for other in nodes:
                if other not in components and has_edge(node, other):
                    components[other] = start
                    stack.append(other)
    return components


def group_by_simhash(rows, max_distance=4, shingle_size=4):
    hashes = {doc_id: simhash(text, shingle_size) for doc_id, text in rows}
    components = find_connected_components(
        hashes, lambda a, b: (hashes[a] ^ hashes[b]).bit_count() <= max_distance
    )
    return [
        (doc_id, f"{hashes[doc_id]:016x}", components[doc_id]) for doc_id, _ in rows
    ]


def compute_mix_targets(sizes, weights, max_copies=3):
    targets, uncapped = {}, set(sizes)
    while True:
        remaining, total_weight = sum(sizes.values()) - sum(targets.values()), sum(
            weights[s] for s in uncapped
        )
        shares = {
            source: remaining * weights[source] / (total_weight or 1)
            for source in uncapped
        }
        capped = {
            source for source in uncapped if shares[source] > max_copies * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= {source: float(max_copies * sizes[source]) for source in capped}
        uncapped -= capped


def compute_ppm_bits(training_texts, text, order):
    """Return the code length in bits under PPM method C with exclusion, computed byte by byte."""
    counts = defaultdict(Counter)
    for sample in (b"\xff" * order + sample for sample in training_texts):
        for i in range(order, len(sample)):
            for length in range(order + 1):
                counts[sample[i - length : i]][sample[i]] += 1
    bits, text = 0.0, b"\xff" * order + text
    for i in range(order, len(text)):
        excluded = set()
        for freqs in filter(
            None, (counts[text[i - n : i]] for n in range(order, -1, -1))
        ):
            total = sum(n for byte, n in freqs.items() if byte not in excluded) + len(
                freqs
            )
            bits += math.log2(total / (freqs[text[i]] or len(freqs)))
            if text[i] in freqs:
                break
            excluded |= set(freqs)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def find_nearest_neighbours(rows, query_ids, k):
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in rows
        if vec_id is not None
        and vector
        and all(x is not None and math.isfinite(x) for x in vector)
        and any(vector)
    }
    for query_id in filter(valid_vectors.__contains__, query_ids):
        query = valid_vectors[query_id]
        candidates = (
            i
            for i in valid_vectors
            if i != query_id and len(valid_vectors[i]) == len(query)
        )
        nearest = sorted((math.dist(query, valid_vectors[i]), i) for i in candidates)[
            :k
        ]
        yield from (
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(nearest, 1)
        )
