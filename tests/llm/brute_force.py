"""Brute-force reference implementations of the exact operators."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations
from string import ascii_lowercase, ascii_uppercase

import regex

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = spaced_words((text or "").translate(_LOWER))
    return set(windows(words, min(width, len(words)))) if words else set()


def find_jaccard_components(
    rows: list[tuple], width: int, threshold: float
) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id)`` by comparing ``(doc_id, text)`` rows pairwise."""
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    min_similarity = Fraction(str(threshold))
    components = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if (
            n_shared
            and n_shared >= min_similarity * len(shingle_sets[a] | shingle_sets[b])
            and components[a] != components[b]
        ):
            components = [
                components[a] if component == components[b] else component
                for component in components
            ]
    ids_by_component = defaultdict(list)
    for (doc_id, _), component in zip(rows, components, strict=True):
        ids_by_component[component] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, len(shingles), min(ids_by_component[component], default=None))
        for (doc_id, _), shingles, component in zip(
            rows, shingle_sets, components, strict=True
        )
    ]


def find_benchmark_hits(
    rows: list[tuple], benchmark_items: list[tuple], width: int = 10
) -> list[tuple]:
    """Return ``(doc_id, n_words, n_hit, item_ids)``, the benchmark overlap of each ``(doc_id, text)``."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tokenize_words(text):
            for ngram in windows(words, min(width, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_ids))
        )
    return results


def statistics(text: str | None) -> tuple[int, ...]:
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` for a text."""
    words, text = spaced_words(text), text or ""
    lines = [line for line in text.split("\n") if spaced_words(line)]
    ngrams = windows(words, 5)
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return the strict PII matches, ordered by kind and then by start offset."""

    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn_check(value: str) -> bool:
        weighted = [
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        ]
        return sum(number // 10 + number % 10 for number in weighted) % 10 == 0

    def has_valid_octets(value: str) -> bool:
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", has_valid_octets),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda v: 16 <= len(extract_digits(v)) <= 19 and passes_luhn_check(v),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda v: 8 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def filter_audit(docs: list[tuple], labels: list[tuple]) -> list[tuple]:
    """Apply the five standard filters to ``(doc_id, text, source)`` rows in every order."""

    def get_failed_filters(doc_id: int | None, text: str) -> str:
        words = spaced_words(text)
        same_text_ids = [
            other_id
            for other_id, other_text, _ in docs
            if (other_text or "") == text and other_id is not None
        ]
        checks = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": re.search("[#$%&*|]", text),
            "E": doc_id is not None and min(same_text_ids) < doc_id,
        }
        return "".join(filter_id for filter_id in checks if checks[filter_id])

    good_ids, toxic_ids = (
        {row[0] for row in labels if row[col_index] == 1} - {None}
        for col_index in (1, 2)
    )
    docs_by_source = defaultdict(list)
    rows = []
    shapley = Counter()
    for doc_id, text, source in docs:
        docs_by_source[source or ""].append(
            (doc_id, get_failed_filters(doc_id, text or ""))
        )
    for source_key, source_docs in docs_by_source.items():
        for order in permutations("ABCDE"):
            remaining, already_removed = source_docs, []
            for step, filter_id in enumerate(order, start=1):
                removed = [doc for doc in remaining if filter_id in doc[1]]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                counts = [
                    len(remaining),
                    len(removed),
                    sum(filter_id in failed for _, failed in already_removed),
                ]
                counts.append(sum(failed == filter_id for _, failed in source_docs))
                counts += [
                    sum(doc_id in ids for doc_id, _ in removed)
                    for ids in (good_ids, toxic_ids)
                ]
                rows.append((source_key, "".join(order), step, *counts, filter_id))
                already_removed += removed
                shapley[source_key, filter_id] += len(removed)
    return [(*row, shapley[row[0], filter_id], filter_id) for *row, filter_id in rows]


def phrase_counts(rows: list[tuple], max_words: int = 5) -> tuple[Counter, Counter]:
    """Count each ``(lang, ngram)`` and the total words per language in ``(lang, text)`` rows."""
    ngram_counts, word_totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(_LOWER)):
            words = re.findall(r"[^\x20\x09]+", segment)
            word_totals[lang] += len(words)
            for width in range(1, max_words + 1):
                ngram_counts.update((lang, ngram) for ngram in windows(words, width))
    return ngram_counts, word_totals


def find_collocations(
    rows: list[tuple], min_count: int, top_k: int, subsumption_pct: int
) -> list[tuple]:
    """Return ``(lang, rank, phrase, a, l, r, n, score, cut)`` rows by counting every n-gram."""
    ngram_counts, word_totals = phrase_counts(rows)
    candidates = {
        key: count
        for key, count in ngram_counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, subphrase)
        for (lang, words), count in candidates.items()
        for width in range(2, len(words))
        for subphrase in windows(words, width)
        if 100 * count >= subsumption_pct * ngram_counts[lang, subphrase]
    }
    phrases_by_lang = defaultdict(list)
    for lang, words in candidates.keys() - subsumed:
        count, total_words = ngram_counts[lang, words], word_totals[lang]
        split_points = range(1, len(words))
        split_counts = {
            k: (ngram_counts[lang, words[:k]], ngram_counts[lang, words[k:]])
            for k in split_points
        }
        score, split_point = min(
            (1000 * count * total_words // (left * right), k)
            for k, (left, right) in split_counts.items()
        )
        phrases_by_lang[lang].append(
            (
                " ".join(words),
                count,
                *split_counts[split_point],
                total_words,
                score,
                split_point,
            )
        )
    for phrases in phrases_by_lang.values():
        phrases.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
    return [
        (lang, rank, *row)
        for lang in phrases_by_lang
        for rank, row in enumerate(phrases_by_lang[lang][:top_k], start=1)
    ]


def tokenize_letter_words(text: str | None) -> list[str]:
    return regex.findall(
        r"[\p{L}\p{M}]+", "".join(char.lower()[0] for char in text or "")
    )


def predict_languages(
    training_rows: list[tuple], texts: list[str | None]
) -> list[tuple[str, float]]:
    """Predict each text's language and its probability from counts over ``(text, lang)`` rows."""

    def extract_features(word: str, order: int) -> list:
        return (
            [word]
            if order == 0
            else windows(list(f" {word} " if order > 1 else word), order)
        )

    doc_counts = Counter(lang for _, lang in training_rows)
    orders = (0, 4, 3, 2, 1)
    counts = {order: {lang: Counter() for lang in doc_counts} for order in orders}
    for text, lang in training_rows:
        for order in orders:
            counts[order][lang].update(
                f
                for w in tokenize_letter_words(text)
                for f in extract_features(w, order)
            )
    log_ratios = {order: defaultdict(Counter) for order in orders}
    for order, counts_by_lang in counts.items():
        unseen_prob = (
            min(
                min(feature_counts.values()) / feature_counts.total()
                for feature_counts in counts_by_lang.values()
            )
            / 2
        )
        for lang, feature_counts in counts_by_lang.items():
            total = feature_counts.total()
            for feature, n in feature_counts.items():
                log_ratios[order][feature][lang] = math.log(n / total / unseen_prob)

    def predict(text: str | None) -> tuple[str, float]:
        if not regex.search(r"\p{L}", text or ""):
            return "und", 0.0
        log_scores = {lang: math.log(doc_counts[lang]) for lang in sorted(doc_counts)}
        for word, n in Counter(tokenize_letter_words(text)).items():
            matches_per_order = (
                [
                    log_ratios[o][f]
                    for f in extract_features(word, o)
                    if f in log_ratios[o]
                ]
                for o in orders
            )
            for ratio_by_lang in (
                backoff_matches := next(filter(None, matches_per_order), [])
            ):
                for lang in ratio_by_lang:
                    log_scores[lang] += n * ratio_by_lang[lang] / len(backoff_matches)
        best_lang = max(log_scores, key=log_scores.get)
        return best_lang, 1 / sum(
            math.exp(score - log_scores[best_lang]) for score in log_scores.values()
        )

    return [predict(text) for text in texts]


def stemmed(text: str) -> Counter:
    """Count the words of an ASCII text along with their five- and seven-letter prefixes."""
    words = tokenize_letter_words(text)
    return Counter(
        words + [word[:n] for word in words for n in (5, 7) if len(word) > n]
    )


def build_cosine_scorer(
    texts: dict[int, str], toxic_labels: dict[int, int], toxic_term_weight: float
):
    """Build a function that returns a text's weighted TF-IDF cosine similarity to each labelled text.

    Near-duplicates are counted individually, so their terms must not be close to the threshold for
    being treated as indicative of toxicity.
    """
    counts_by_doc = {doc_id: stemmed(text) for doc_id, text in texts.items()}
    doc_frequencies = Counter(
        term for term_counts in counts_by_doc.values() for term in term_counts
    )
    class_sizes = Counter(toxic_labels.values())
    label_counts_by_term = defaultdict(Counter)
    for doc_id, label in toxic_labels.items():
        for term in counts_by_doc[doc_id]:
            label_counts_by_term[term][label] += 1

    def compute_weight(term: str) -> float:
        if term not in label_counts_by_term:
            return math.log1p(len(texts))
        label_counts = label_counts_by_term[term]
        log_likelihood_ratio = sum(
            n * math.log(n / label_counts.total() * len(toxic_labels) / class_sizes[y])
            for y, n in label_counts.items()
        )
        is_toxic_term = label_counts[1] * class_sizes[0] > 5 * label_counts[
            0
        ] * class_sizes[1] and log_likelihood_ratio > math.log(len(toxic_labels))
        return math.log1p(len(texts) / doc_frequencies[term]) * (
            toxic_term_weight if is_toxic_term else 1
        )

    def vectorize(term_counts: Counter) -> Counter:
        weights = {
            term: n**0.5 * compute_weight(term) for term, n in term_counts.items()
        }
        return Counter(
            {
                term: value / math.hypot(*weights.values())
                for term, value in weights.items()
            }
        )

    doc_vectors = {doc_id: vectorize(counts_by_doc[doc_id]) for doc_id in toxic_labels}

    def compute_similarities(text: str) -> dict[int, float]:
        query_vector = vectorize(stemmed(text))
        return {
            i: sum(query_vector[term] * x for term, x in doc_vector.items())
            for i, doc_vector in doc_vectors.items()
        }

    return compute_similarities


def hilbert_path(bits: int) -> list[tuple[int, int]]:
    """Return the cells of a square grid in Hilbert curve order, built recursively by quadrant."""
    if not bits:
        return [(0, 0)]
    quadrant_path = hilbert_path(bits - 1)
    half = 1 << bits - 1
    return [
        *[(y, x) for x, y in quadrant_path],
        *[(x, y + half) for x, y in quadrant_path],
        *[(x + half, y + half) for x, y in quadrant_path],
        *[(2 * half - 1 - y, half - 1 - x) for x, y in quadrant_path],
    ]


def shards(rows: list[tuple], n_shards: int, bits: int) -> list[tuple]:
    """Append the Hilbert index, shard and slot to each ``(id, x, y)`` row, breaking ties by id."""

    def quantize_rank(row: tuple, axis: int) -> int:
        row_key, *all_keys = [
            (other[axis] is not None, other[axis] or 0) for other in [row, *rows]
        ]
        midrank = sum(key < row_key for key in all_keys) + Fraction(
            all_keys.count(row_key), 2
        )
        return int(midrank * (1 << bits) / len(rows))

    path = hilbert_path(bits)
    rows_by_shard = defaultdict(list)
    sorted_rows = sorted(
        (path.index((quantize_rank(row, 1), quantize_rank(row, 2))), row)
        for row in rows
    )
    for position, (hilbert_index, row) in enumerate(sorted_rows):
        rows_by_shard[(2 * position + 1) * n_shards // (2 * len(rows))].append(
            (*row, hilbert_index)
        )
    return [
        (*row, shard, slot)
        for shard in rows_by_shard
        for slot, row in enumerate(rows_by_shard[shard])
    ]


def compute_site_priors(rows: list[tuple]) -> list[float]:
    """Return the leave-one-out site posterior for each ``(site, text_score)`` row."""
    global_mean = sum(score for _, score in rows) / len(rows)
    prior_strengths = []

    def get_scores(prefix: tuple) -> list[float]:
        return [score for site, score in rows if site[: len(prefix)] == prefix]

    def compute_posterior(site: tuple, held_out: list[float]) -> float:
        if not site:
            return global_mean
        prior_strength = prior_strengths[len(site) - 1]
        site_scores = get_scores(site)
        smoothed_sum = (
            sum(site_scores)
            - sum(held_out)
            + prior_strength * compute_posterior(site[:-1], held_out)
        )
        return smoothed_sum / (len(site_scores) - len(held_out) + prior_strength)

    for depth in range(1, len(rows[0][0]) + 1):
        excess_variance = max_excess_variance = 0.0
        for site in {site[:depth] for site, _ in rows}:
            parent_mean = compute_posterior(site[:-1], [])
            n = len(get_scores(site))
            if n > 1:
                excess_variance += (
                    sum(get_scores(site)) / n - parent_mean
                ) ** 2 - parent_mean * (1 - parent_mean) / n
                max_excess_variance += parent_mean * (1 - parent_mean) * (1 - 1 / n)
        prior_strengths.append(
            1 / min(max(excess_variance / max_excess_variance, 1e-9), 0.5) - 1
        )
    return [compute_posterior(site, [score]) for site, score in rows]
