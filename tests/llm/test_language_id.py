import math
import random
from collections import Counter
from itertools import combinations

import pytest

from noteloom.llm.language_id import (
    BLOCK_BYTES,
    identify_languages,
    train_language_model,
)
from tests.llm.support import (
    TEXT_SCHEMA,
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import settings

# Synthetic languages, two of which share half their alphabet.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгдежз"}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    rows = [
        (words(rng, 200, alphabet), lang)
        for lang, alphabet in list(ALPHABETS.items()) * 10
    ]
    edge_cases = [
        (None, "aa"),
        ("", "bb"),
        ("123", "digits"),
        ("unlabelled", None),
        rows[0],
    ]
    return train_language_model(
        with_conflicting_columns(table(spark, LABELLED_SCHEMA, rows + edge_cases))
    )


def predict_languages(spark, model, texts: list) -> list:
    docs_df = with_conflicting_columns(table(spark, TEXT_SCHEMA, enumerate(texts)))
    predictions_df = identify_languages(
        docs_df.withColumn("score", docs_df.text), model
    )
    return predictions_df.orderBy("doc_id").collect()


def test_detects_languages_and_their_proportions(spark, model):
    rng = random.Random(5)
    specs = [{"bb": 100}, {"aa": 700, "bb": 300}, {"cc": 500, "bb": 300, "aa": 200}]
    specs += [{"aa": 100_000, "cc": 150_000}]
    texts = [
        " ".join(words(rng, n, ALPHABETS[lang]) for lang, n in spec.items())
        for spec in specs
    ]
    for row, spec in zip(predict_languages(spark, model, texts), specs):
        proportions = {lang: count / sum(spec.values()) for lang, count in spec.items()}
        assert dict(row.mixture) == pytest.approx(proportions, abs=0.03)
        assert row.lang_pred == max(proportions, key=proportions.get)
        assert row.score == pytest.approx(max(proportions.values()), abs=0.03)


def reference_spans(text: str) -> list[tuple[int, list[str]]]:
    """Return the letter count and n-grams of each 32-character span that contains letters."""
    padded = f"  {text}".ljust(len(text) + 36)
    spans = []
    for start in range(2, len(text) + 2, 32):
        ngrams = [
            padded[end - n : end]
            for end in range(start + 1, start + 33)
            for n in (1, 2, 3)
        ]
        if num_letters := sum(map(str.isalpha, padded[start : start + 32])):
            spans.append((num_letters, [ngram for ngram in ngrams if ngram.strip()]))
    return spans


def reference_mixture(
    text: str, counts: dict[str, Counter], penalty: float
) -> dict[str, float]:
    """Return the mixture with the highest penalised likelihood over all language subsets, using unhashed n-grams."""
    spans = []
    totals = {lang: ngram_counts.total() for lang, ngram_counts in counts.items()}
    for num_letters, ngrams in reference_spans(text):
        log_probs = {
            lang: sum(
                math.log(0.99 * ngram_counts[g] / totals[lang] + 0.01 / 2**18)
                for g in ngrams
            )
            / 3
            for lang, ngram_counts in counts.items()
        }
        odds = {
            lang: math.exp(max(log_prob - max(log_probs.values()), -60))
            for lang, log_prob in log_probs.items()
        }
        spans.append((num_letters, odds))

    def fit(languages: tuple[str, ...]) -> tuple[float, dict[str, float]]:
        proportions = dict.fromkeys(languages, 1 / len(languages))
        for _ in range(50):
            log_likelihood, span_proportions, letter_counts = 0.0, Counter(), Counter()
            for num_letters, odds in spans:
                marginal = sum(odds[lang] * proportions[lang] for lang in languages)
                log_likelihood += math.log(marginal)
                for lang in languages:
                    span_proportions[lang] += (
                        odds[lang] * proportions[lang] / marginal / len(spans)
                    )
                    letter_counts[lang] += (
                        odds[lang] * proportions[lang] / marginal * num_letters
                    )
            proportions = span_proportions
        total_penalty = len(languages) * (penalty + math.log(len(spans)) / 2)
        return log_likelihood - total_penalty, {
            lang: n / letter_counts.total() for lang, n in letter_counts.items()
        }

    subsets = [
        subset
        for size in range(1, len(counts) + 1)
        for subset in combinations(counts, size)
    ]
    return max(map(fit, subsets), key=lambda result: result[0])[1]


def test_mixtures_match_exhaustive_search(spark):
    rng = random.Random(7)
    rows = [(words(rng, 1500, alphabet), lang) for lang, alphabet in ALPHABETS.items()]
    counts = {
        lang: Counter(g for _, ngrams in reference_spans(text) for g in ngrams)
        for text, lang in rows
    }
    specs = [
        rng.choices(list(ALPHABETS.values()), k=rng.randint(1, 4)) for _ in range(60)
    ]
    texts = [
        " ".join(words(rng, rng.randint(1, 40), alphabet) for alphabet in spec)
        for spec in specs
    ]
    expected = [reference_mixture(text, counts, penalty=10) for text in texts]
    predictions = predict_languages(
        spark, train_language_model(table(spark, LABELLED_SCHEMA, rows)), texts
    )
    assert set(map(len, expected)) == {1, 2, 3}
    assert [dict(row.mixture) for row in predictions] == [
        pytest.approx(e, abs=0.005) for e in expected
    ]


def test_penalty_excludes_language_with_weak_evidence(spark, model):
    docs_df = table(
        spark,
        TEXT_SCHEMA,
        [(1, words(random.Random(6), 300, ALPHABETS["aa"]) + " " * 40 + "kl")],
    )
    sizes = [
        len(identify_languages(docs_df, model, penalty=p).first().mixture)
        for p in (0, 100)
    ]
    assert sizes == [2, 1]


def test_edge_case_texts(spark, model):
    rows = predict_languages(
        spark,
        model,
        [None, "", "12 + 3 ½", "\N{COMBINING TILDE}", "ABBA", "abba", "語"],
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [(row.lang_pred, row.score, row.mixture) for row in rows[:4]] == [
        ("und", 0, [])
    ] * 4
    assert (rows[4].lang_pred, rows[4].score) == ("aa", rows[5].score)
    assert (rows[6].lang_pred, rows[6].score) == ("aa", pytest.approx(1 / 3))
    assert preserves_conflicting_columns(rows)


def test_empty_tables(spark, model):
    assert predict_languages(spark, model, []) == []
    empty_model = train_language_model(table(spark, LABELLED_SCHEMA, []))
    assert predict_languages(spark, empty_model, ["some text"])[0].lang_pred == "und"


def test_single_language_blocks_give_same_predictions(spark, model):
    rng = random.Random(8)
    specs = [["aa"], ["cc"], ["bb", "cc"], ["aa", "bb", "cc", "cc"]]
    texts = [
        " ".join(words(rng, 150, ALPHABETS[lang]) for lang in spec) for spec in specs
    ]
    baseline = predict_languages(spark, model, [*texts, None, "語"])
    with settings(spark, {BLOCK_BYTES.name: 1}):
        for expected, actual in zip(
            baseline, predict_languages(spark, model, [*texts, None, "語"]), strict=True
        ):
            assert dict(actual.mixture) == pytest.approx(dict(expected.mixture))
            assert (actual.lang_pred, actual.score) == (
                expected.lang_pred,
                pytest.approx(expected.score),
            )


def test_training_supports_many_languages(spark):
    rng = random.Random(9)
    alphabets = {
        f"l{n}": "".join(chr(0x4E00 + 4 * n + i) for i in range(4)) for n in range(176)
    }
    rows = [(words(rng, 60, alphabet), lang) for lang, alphabet in alphabets.items()]
    texts = [words(rng, 20, alphabet) for alphabet in alphabets.values()]
    predictions = predict_languages(
        spark, train_language_model(table(spark, LABELLED_SCHEMA, rows)), texts
    )
    assert [row.lang_pred for row in predictions] == list(alphabets)
