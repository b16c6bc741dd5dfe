import random
from collections import Counter, defaultdict
from functools import cache
from math import log10

import pytest

from gatebook.llm.katz import KatzModel, score_documents, train
from gatebook.llm.katz.model import BACKOFF, PROBABILITY
from gatebook.llm.katz.training import compute_good_turing_ratios
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.texts import documents, generate_words, extract_words

START, END = " start", " end"


def generate_zipf_texts(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    words = generate_words(1500, 1)
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(60))) for _ in range(count)
    ]


def extract_ngrams(text: str | None, length: int) -> list[tuple]:
    tokens = [*[START] * (length - 1), *extract_words(text), END]
    return [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]


def compute_reference_scores(
    train_texts: list[str | None], rows: list[tuple], order: int
) -> list[tuple]:
    counts_by_history = defaultdict(Counter)
    ratios = {}
    for length in range(1, order + 1):
        counts = Counter(
            ngram for text in train_texts for ngram in extract_ngrams(text, length)
        )
        ratios[length - 1] = compute_good_turing_ratios(Counter(counts.values()))
        for ngram, count in counts.items():
            counts_by_history[ngram[:-1]][ngram[-1]] = count

    @cache
    def compute_probs_and_backoff(history: tuple) -> tuple[dict, float]:
        counts = counts_by_history[history]
        discounts = ratios[len(history)]
        total = counts.total() + all(
            count not in discounts for count in counts.values()
        )
        probs = {
            word: count * discounts.get(count, 1) / total
            for word, count in counts.items()
        }
        lower_order_mass = (
            sum(get_probability(history[1:], word) for word in probs) if history else 0
        )
        return probs, (1 - sum(probs.values())) / (1 - lower_order_mass)

    def get_probability(history: tuple, word: str) -> float:
        probs, backoff = compute_probs_and_backoff(history)
        if word in probs:
            return probs[word]
        return (
            backoff * get_probability(history[1:], word)
            if history
            else backoff / (len(probs) + 1)
        )

    unigrams, scores = counts_by_history[()], []
    smoothed_total = unigrams.total() + 0.5 * (len(unigrams) + 1)
    for doc_id, text in rows:
        counts = [unigrams[word] for (word,) in extract_ngrams(text, 1)]
        unigram_score = sum(log10((count + 0.5) / smoothed_total) for count in counts)
        score = sum(
            log10(get_probability(ngram[:-1], ngram[-1]))
            for ngram in extract_ngrams(text, order)
        )
        scores.append(
            (doc_id, len(counts), sum(map(bool, counts)), unigram_score, score)
        )
    return scores


def test_good_turing_discounted_mass_equals_singleton_mass():
    count_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 45}
    ratios = compute_good_turing_ratios(count_of_counts)
    assert ratios[1] == pytest.approx((2 * 300 / 1000 - 0.27) / (1 - 0.27))
    assert sum(
        count_of_counts[c] * c * (1 - ratios[c]) for c in range(1, 6)
    ) == pytest.approx(1000)
    assert (
        compute_good_turing_ratios({})
        == compute_good_turing_ratios({1: 4})
        == compute_good_turing_ratios({2: 9})
        == {}
    )


def test_trigram_model_matches_reference_and_sums_to_one(
    spark, as_at_scale, monkeypatch, tmp_path
):
    monkeypatch.setattr("gatebook.llm.katz.training.FREQUENT_ENTRIES", 20)
    monkeypatch.setattr("gatebook.llm.parcels.FAN_OUT", 3)
    train_texts = generate_zipf_texts(150, 2)
    rows = list(enumerate([*train_texts[:20], *generate_zipf_texts(40, 3)], start=-5))
    train(
        documents(spark, list(enumerate(train_texts))),
        order=3,
        path=str(tmp_path / "model"),
    )
    model = KatzModel(spark, str(tmp_path / "model"))
    scores = score_documents(documents(spark, rows), model).drop("perplexity")
    assert_same_rows(scores, compute_reference_scores(train_texts, rows, 3))

    def load_entries(kind: str, *lengths: int) -> dict:
        return {
            row[:-2]: 10 ** row[-1]
            for n in lengths
            for row in collect_rows(model.table(n, kind))
        }

    probabilities = load_entries(PROBABILITY, 1, 2, 3)
    backoff_weights = load_entries(BACKOFF, 1, 2)

    def get_probability(ngram: tuple) -> float:
        if ngram in probabilities or len(ngram) == 1:
            return probabilities.get(ngram, 10**model.unknown)
        return backoff_weights.get(ngram[:-1], 1) * get_probability(ngram[1:])

    tokens = [ngram for ngram in probabilities if len(ngram) == 1]
    tokens += [("unseen",)] * (model.types + 1)
    for history in random.Random(4).sample(sorted(backoff_weights), 200):
        assert sum(
            get_probability(history + token) for token in tokens
        ) == pytest.approx(1, abs=1e-12)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_zipf_texts(8000, 5))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Same words"),
        (5, "same WORDS"),
        (6, long_text),
    ]
    rows += [(7, "hot pair " * 2000), (8, "never seen before")]
    train_rows = [*rows[:-1], rows[3], (None, "no id")]
    model = train(documents(spark, train_rows, "count", "word"))
    scores = score_documents(
        documents(spark, [*train_rows, rows[-1]], "score", "token"), model
    )
    expected = compute_reference_scores([text for _, text in train_rows], rows, 2)
    assert_same_rows(scores.drop("perplexity"), expected)


def test_handles_empty_input(spark):
    model = train(documents(spark, []))
    scores = score_documents(documents(spark, [(1, "a b")]), model)
    assert_same_rows(scores, [(1, 3, 0, 0.0, 0.0, 1.0)])
    assert score_documents(documents(spark, []), model).count() == 0
