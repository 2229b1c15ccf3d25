"""Brute-force reference implementations of the corpus operators on ``{doc_id: text}``, plus small test corpora."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

from glyphmill.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï İK ſ 😀 x\x1fy\x00z",
    "la " * 300,
    "w" * 5000,
]


def make_documents(spark, texts):
    """Create a multi-partition documents DataFrame from ``{doc_id: text}``, or from pairs to allow duplicate IDs."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return create_local_df(spark, rows, "doc_id long, text string").repartition(3)


def generate_text(seed, n_words, vocabulary=5000):
    """Generate text from random synthetic words, some of them long or non-ASCII."""
    rng = random.Random(seed)
    return " ".join(
        f"w{n}" + "é" * (n % 7 == 0) * (n % 40)
        for n in rng.choices(range(vocabulary), k=n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_repetitive_corpus():
    """Build a corpus with exact and near duplicates, a shared passage, periodic and low-vocabulary texts, and edge cases."""
    base = generate_text(0, 150)
    passage = generate_text(1, 14)
    texts = [
        *EDGE_CASE_TEXTS,
        *[base] * 5,
        *(replace_random_words(base, seed, 3) for seed in range(12)),
        base.replace(" ", "\n "),
    ]
    texts += [
        f"{generate_text(seed, 20)} {passage} {generate_text(-seed, 20, 50)}"
        for seed in range(2, 40)
    ]
    texts += [
        "la " * 40,
        "la di " * 70,
        f"{generate_text(50, 40)} and again {generate_text(50, 40)}",
    ]
    texts += [generate_text(seed, 120, vocabulary=2) for seed in range(60, 66)]
    ids = random.Random(0).sample(range(-50, 10**12), len(texts))
    return dict(zip(ids, texts))


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def sliding_windows(symbols, width):
    return [symbols[start : start + width] for start in range(len(symbols) - width + 1)]


def remove_windows(symbols, starts, width):
    """Remove the windows at ``starts``; return the total count, removed count, removed spans and remaining symbols."""
    covered = [False] * len(symbols)
    for start in starts:
        covered[start : start + width] = [True] * width
    runs = [
        list(run)
        for is_covered, run in groupby(range(len(symbols)), covered.__getitem__)
        if is_covered
    ]
    spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
    return (
        len(symbols),
        sum(covered),
        spans,
        [symbol for symbol, is_covered in zip(symbols, covered) if not is_covered],
    )


def without_repeated_bytes(texts, width, keep_first):
    encoded = {doc_id: (texts[doc_id] or "").encode() for doc_id in sorted(texts)}
    counts = Counter(
        hash(window)
        for text in encoded.values()
        for window in sliding_windows(text, width)
    )
    seen = set()
    for doc_id, text in encoded.items():
        starts = []
        for start, window_hash in enumerate(map(hash, sliding_windows(text, width))):
            if window_hash in seen if keep_first else counts[window_hash] > 1:
                starts.append(start)
            seen.add(window_hash)
        *stats, remaining = remove_windows(text, starts, width)
        yield doc_id, *stats, bytes(remaining)


def without_repeated_words(texts, width):
    seen = set()
    for doc_id in sorted(texts):
        words = tuple(split_on_whitespace(texts[doc_id]))
        ngrams = sliding_windows(words, width)
        *stats, remaining = remove_windows(
            words, [start for start, ngram in enumerate(ngrams) if ngram in seen], width
        )
        seen.update(ngrams)
        yield doc_id, *stats, " ".join(remaining)


def components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while any(component_ids[left] != component_ids[right] for left, right in edges):
        for left, right in edges:
            component_ids[left] = component_ids[right] = min(
                component_ids[left], component_ids[right]
            )
    return component_ids


def near_duplicate_classes(texts, width, min_jaccard_pct):
    doc_words = {
        doc_id: tuple(split_on_whitespace(lower(text)))
        for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: set(map(hash, sliding_windows(words, min(width, len(words)) or 1)))
        for doc_id, words in doc_words.items()
    }
    edges = [
        (left, right)
        for (left, smaller), (right, larger) in combinations(
            sorted(shingles.items(), key=lambda item: len(item[1])), 2
        )
        if smaller and 100 * len(smaller) >= min_jaccard_pct * len(larger)
        if 100 * len(smaller & larger) >= min_jaccard_pct * len(smaller | larger)
    ]
    return [
        (doc_id, len(shingles[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in components(shingles, edges).items()
    ]


def measure_contamination(texts, benchmark_items, width):
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tuple(split_normalized_words(text))
        for ngram in sliding_windows(words, min(width, len(words)) or 1):
            ngram_index[ngram].add(item_id)
    sizes = set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words = tuple(split_normalized_words(text))
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start, ngram in enumerate(sliding_windows(words, size)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[ngram]
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(matched_positions)


def find_license_phrases(texts):
    phrases = {
        ("mit", "license"): "mit",
        ("apache", "license"): "apache",
        ("general", "public", "license"): "gpl",
    }
    for doc_id, text in texts.items():
        words = tuple(split_normalized_words(text))
        matches = [
            (start, phrases[w])
            for size in (2, 3)
            for start, w in enumerate(sliding_windows(words, size))
            if w in phrases
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        yield doc_id, len(words), len(matches), min(starts, default=None), max(
            starts, default=None
        ), labels


def find_pattern_secrets(text):
    """Return ``(kind, start, end)`` for each secret pattern match, ordered by start and then by kind."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
    secrets = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, lower(text))
        if len(match[2]) >= 12
    ]
    secrets += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(match[0]) >= 18
    ]
    secrets += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text or "")
        if len(match[0]) >= 16
    ]
    return sorted(secrets, key=lambda secret: secret[1])
