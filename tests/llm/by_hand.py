"""Brute-force reference implementations in plain Python, used to compute expected results."""

import base64
import math
import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path

import numpy as np
import tiktoken
from xxhash import xxh64_intdigest

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def plain_words(text):
    return re.findall(r"[^\W_]+", (text or "").casefold())


def passes_luhn(digits):
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def find_pattern_spans(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 14 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 10 <= len(extract_digits(m)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def make_unigram_scorer(training_texts):
    """Return a function mapping a text to (token count, known token count, log10 probability)."""
    counts = Counter(
        token for text in training_texts for token in [*lower_words(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)

    def score(text):
        freqs = [counts[token] for token in [*lower_words(text), None]]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((c + 0.5) / total) for c in freqs),
        )

    return score


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance between `pattern` and any substring of `text`."""
    row = [0] * (len(text) + 1)
    for word in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_word in enumerate(text):
            row.append(
                min(prev_row[i] + (word != text_word), prev_row[i + 1] + 1, row[-1] + 1)
            )
    return min(row)


def benchmark_matches(docs, items, max_edit_ratio=0.15):
    """Yield (doc_id, item_id, item length, edits) for each pair within the edit limit.

    Computes the full edit distance matrix for every pair. Documents are concatenated, with padding
    too wide for a match to span, so that NumPy can fill a whole row at once.
    """
    vocab = defaultdict(lambda: len(vocab) + 1)

    def encode(text):
        return [
            vocab[word]
            for word in plain_words(re.sub("([一-鿿])", r" \1 ", text or ""))
        ]

    texts = [encode(text) for _, text in docs]
    for item_id, item in ((item_id, encode(text)) for item_id, text in set(items)):
        max_edits = int(len(item) * max_edit_ratio + 1e-9)
        padded = [[0] * (max_edits + 1) + text for text in texts]
        corpus = np.concatenate(padded, dtype=np.int32)
        row = np.zeros(len(corpus) + 1, np.int32)
        offsets = np.arange(len(corpus) + 1, dtype=np.int32)
        for word in item:
            row = np.append(
                row[0] + 1, np.minimum(row[:-1] + (corpus != word), row[1:] + 1)
            )
            row = np.minimum.accumulate(row - offsets) + offsets
        ends = np.cumsum([len(text) for text in padded])
        for (doc_id, _), text, end in zip(docs, texts, ends):
            if (
                item
                and text
                and (edits := row[end - len(text) + 1 : end + 1].min()) <= max_edits
            ):
                yield doc_id, item_id, len(item), int(edits)


def nearest_neighbours(rows, query_id, query, k):
    """Return (distance, vec_id) for the `k` nearest rows, excluding `query_id`."""
    candidates = [(vec_id, vector) for vec_id, vector in rows if vec_id != query_id]
    return sorted((math.dist(vector, query), vec_id) for vec_id, vector in candidates)[
        :k
    ]


def make_tiktoken_encoder():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    lines = path.read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def without_repeats(docs, ngram_size):
    """Remove word n-grams that also occur in a document with a smaller ID.

    Yields (doc_id, word count, removed word count, remaining text) for each row.
    """

    def iter_ngrams(tokens):
        starts = range(len(tokens) - ngram_size + 1)
        return (
            (start, " ".join(tokens[start : start + ngram_size])) for start in starts
        )

    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in docs if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in iter_ngrams(words(text)):
            min_id_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in docs:
        tokens = words(text)
        duplicate_mask = np.zeros(len(tokens), bool)
        for start, ngram in iter_ngrams(tokens) if doc_id is not None else ():
            if min_id_by_ngram[ngram] < doc_id:
                duplicate_mask[start : start + ngram_size] = True
        remaining = [
            word
            for word, is_duplicate in zip(tokens, duplicate_mask)
            if not is_duplicate
        ]
        yield doc_id, len(tokens), len(tokens) - len(remaining), " ".join(remaining)


def simhash(text):
    tokens = lower_words(text)
    shingles = [
        tokens[start : start + 3] for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def hamming_groups(fingerprints, max_distance):
    """Return the connected components of unsigned fingerprints, linked by Hamming distance."""
    unvisited, groups = set(fingerprints), set()
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbours = {
                fp for fp in unvisited if (member ^ fp).bit_count() <= max_distance
            }
            unvisited -= neighbours
            group += neighbours
        groups.add(frozenset(group))
    return groups


def shingle_set(text, width):
    tokens = lower_words(text)
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return {tuple(tokens[start : start + width]) for start in starts}


def jaccard_groups(docs, width, threshold_pct):
    """Yield (doc_id, shingle count, smallest ID in its connected component) for each row."""
    sets = [shingle_set(text, width) for _, text in docs]

    def are_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    unvisited = set(range(len(docs)))
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbours = {
                other for other in unvisited if are_similar(sets[member], sets[other])
            }
            unvisited -= neighbours
            group += neighbours
        min_id = min(
            (docs[i][0] for i in group if docs[i][0] is not None), default=None
        )
        yield from ((docs[i][0], len(sets[i]), min_id) for i in group)


def ordered_turns(rows):
    """Group (conv_id, turn, role, text) rows into ordered (role, text) lists by conversation."""
    conversations = defaultdict(list)
    sortable = (
        (c, t is not None, t or 0, role or "", text or "") for c, t, role, text in rows
    )
    for conv_id, _, _, *turn in sorted(row for row in sortable if row[0] is not None):
        conversations[conv_id].append(tuple(turn))
    return dict(conversations)


def prefix_nodes(conversations):
    """Yield statistics for each distinct conversation prefix by scanning all other prefixes."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in members if node)
    words_saved = {
        node: (len(members[node]) - 1) * len(words(node and node[-1][1]))
        for node in members
    }
    for node, ids in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        yield (
            ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(ids),
            child_counts[node],
            sum(not child_counts[other] for other in subtree),
            sum(words_saved[other] for other in subtree),
            sha256(terminal_ids.encode()).hexdigest(),
        )


def hard_negatives(rows, is_anchor, max_positives=5, max_negatives=10):
    """Mine hard negatives from (vec_id, vector, label) rows by sorting all scores."""
    valid_rows = [
        (vec_id, tuple(vector), label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]

    def score(left, right):
        return sum(
            math.floor(256 * x) * math.floor(256 * y) for x, y in zip(left, right)
        )

    for anchor_id, anchor, anchor_label in {
        row for row in valid_rows if is_anchor(row[0])
    }:
        candidates = [
            (-score(anchor, v), n, label)
            for n, v, label in valid_rows
            if n != anchor_id
        ]
        ranked = [(n, -negated, label) for negated, n, label in sorted(candidates)]
        for positive_id, pos_score, _ in [
            row for row in ranked if row[2] == anchor_label
        ][:max_positives]:
            in_range = [
                row
                for row in ranked
                if 30 * pos_score <= 100 * row[1] <= 90 * pos_score
            ]
            negatives = [row for row in in_range if row[2] != anchor_label]
            for rank, (negative_id, neg_score, _) in enumerate(
                negatives[:max_negatives], start=1
            ):
                yield anchor_id, positive_id, rank, negative_id, pos_score, neg_score
