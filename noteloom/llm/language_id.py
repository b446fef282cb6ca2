"""Identifies the languages of a text with a mixture model (based on Lui, Lau and Baldwin, 2014).

Each text is split into short spans that are assumed to be monolingual. Character n-grams give the
likelihood of each span in each language. Expectation-maximisation (EM) estimates the mixture
weights, and languages are added in descending weight order while the penalised likelihood improves.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from noteloom.llm.batches import decode_in_chunks
from noteloom.llm.rows import pack_rows, unpack_rows
from noteloom.scaling.scratch import IterationCheckpoint
from noteloom.scaling.sizes import ConfigurableLimit

UNDETERMINED = "und"

_MAX_NGRAM_ORDER = 3
_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Probability mass spread uniformly over the buckets, so unseen n-grams favour no language.
_SMOOTHING = 0.01
_SPAN_CHARS = 32
_SPANS_PER_BATCH = 2048
_CHUNK_BYTES = 1 << 20
_EM_STEPS = 12
# Caps how much a single span can count against a language, in nats.
_MIN_SPAN_LOG_PROB = -60.0
_MAX_BUFFERED_LANGUAGES = 32

BLOCK_BYTES = ConfigurableLimit("spark.noteloom.languageBlockBytes", 64 << 20)
"""Maximum size of a broadcast model block. Each language takes 1 MiB."""

_SHARE_TYPE = pa.struct({"lang": pa.string(), "share": pa.float64()})
_PREDICTION_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "mixture": pa.list_(_SHARE_TYPE),
        "logs": pa.binary(),
        "rest": pa.float64(),
    }
)


class _ModelBlock(NamedTuple):
    """Log probabilities of hashed n-grams (rows) for a subset of `languages` (columns)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """The sorted `languages` and the checkpointed `counts` per `lang` and n-gram `bucket`."""

    languages: tuple[str, ...]
    counts: DataFrame

    def blocks(self) -> Iterator[_ModelBlock]:
        """Lazily load the model in blocks of bounded size. Always yields at least one block."""
        block_size = max(
            1, BLOCK_BYTES.get(self.counts.sparkSession) // (4 * _NUM_BUCKETS)
        )
        for languages in list(batched(self.languages, block_size)) or [()]:
            totals = self.counts.where(F.col("lang").isin(*languages)).toArrow()
            lang_indices = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
            counts = np.zeros((_NUM_BUCKETS, len(languages)))
            indices = np.asarray(totals["bucket"], np.intp), np.asarray(
                lang_indices, np.intp
            )
            counts[indices] = totals["count"]
            log_probs = np.log(
                (1 - _SMOOTHING) * counts / counts.sum(axis=0)
                + _SMOOTHING / _NUM_BUCKETS
            )
            log_probs[0] = 0
            yield _ModelBlock(languages, log_probs.astype(np.float32))


def train_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Train a model for any number of languages by counting the 1- to 3-grams of labelled texts.

    Rows with a null label or no letters are ignored. Duplicate rows are counted separately.
    """
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        F.col(text_col).cast("binary").alias("text"),
    ).where(F.isnotnull("lang"))
    checkpoint = IterationCheckpoint()
    counts = checkpoint.advance(
        labelled.mapInArrow(_count_ngrams, "lang string, bucket long, count long")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count")),
        languages=F.collect_set("lang"),
    )
    return LanguageModel(tuple(sorted(checkpoint.measures["languages"])), counts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", penalty: float = 10.0
) -> DataFrame:
    """Add language predictions, based on the full text, to every row of `docs`.

    - `mixture` lists each selected `lang` with its `share` of the letters, largest first. An extra
      language must raise the log likelihood by `penalty` plus half the log of the number of spans.
    - `lang_pred` is the first language in `mixture`.
    - `score` is its share, times the probability that the best single language was selected.
      It is low for texts that are multilingual, very short or unlike the training data.

    Null texts and texts without letters get `und`, 0 and an empty mixture, as do all texts if the
    model has no languages. Ties are broken by language name, and identical texts get identical
    results. Other columns are preserved unless they have one of these names. Empty input gives
    empty output.

    Large models are applied in blocks, one pass per block. The languages selected so far are
    carried over as candidates for the next block.
    """
    predictions = pack_rows(
        docs, F.lit(None).cast(from_arrow_type(_PREDICTION_TYPE)).alias("verdict")
    )
    text = F.col("row")[text_col].cast("binary")
    checkpoint = IterationCheckpoint()
    for block in model.blocks():
        is_last = block.languages[-1:] == model.languages[-1:]
        block_bc = docs.sparkSession.sparkContext.broadcast(tuple(block))
        predictions = predictions.withColumn(
            "verdict", _make_prediction_udf(block_bc, penalty, is_last)(text, "verdict")
        )
        if not is_last:
            predictions = checkpoint.advance(predictions)
            block_bc.destroy()
    return unpack_rows(
        predictions,
        lang_pred=F.coalesce(F.get("verdict.mixture", 0)["lang"], F.lit(UNDETERMINED)),
        score=F.col("verdict.score"),
        mixture=F.col("verdict.mixture"),
    )


def _make_prediction_udf(
    block_bc: Broadcast, penalty: float, is_last: bool
) -> Callable[..., Column]:
    def predict(texts: pa.Array, previous: pa.Array) -> pa.Array:
        block = _ModelBlock(*block_bc.value)
        previous_rows = previous.to_pylist()
        predictions = []
        for chunk in decode_in_chunks(texts, _CHUNK_BYTES):
            chunk_previous = previous_rows[
                len(predictions) : len(predictions) + len(chunk)
            ]
            predictions += _predict_languages(
                chunk, chunk_previous, block, penalty, is_last
            )
        return pa.array(predictions, _PREDICTION_TYPE)

    # Marked nondeterministic so Spark doesn't re-evaluate the UDF for each filter on its result.
    return F.arrow_udf(predict, from_arrow_type(_PREDICTION_TYPE)).asNondeterministic()


class _Spans:
    """Fixed-length text spans with at least one letter. `owners` holds each span's text index."""

    def __init__(self, texts: list[str]) -> None:
        # Pad each text with enough spaces that no n-gram crosses into the next text.
        span_counts = [
            (len(text) + _MAX_NGRAM_ORDER - 2) // _SPAN_CHARS + 1 for text in texts
        ]
        padded = [
            text.ljust(count * _SPAN_CHARS) for text, count in zip(texts, span_counts)
        ]
        code_points = np.frombuffer(
            "".join([" " * (_MAX_NGRAM_ORDER - 1), *padded]).encode("utf-32-le"), "<u4"
        )
        symbols, is_letter = _build_symbol_tables(code_points)
        letter_counts = (
            is_letter.take(code_points[_MAX_NGRAM_ORDER - 1 :])
            .reshape(-1, _SPAN_CHARS)
            .sum(axis=1)
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            symbols.take(code_points), _SPAN_CHARS + _MAX_NGRAM_ORDER - 1
        )
        self._windows = windows[::_SPAN_CHARS][letter_counts > 0]
        self.owners = np.repeat(np.arange(len(texts)), span_counts)[letter_counts > 0]
        self.letters = letter_counts[letter_counts > 0]

    def ngrams(self) -> Iterator[np.ndarray]:
        """Yield batches of hash buckets, one column per span. All-blank n-grams map to bucket 0."""
        for start in range(0, len(self._windows), _SPANS_PER_BATCH):
            symbols = np.ascontiguousarray(
                self._windows[start : start + _SPANS_PER_BATCH].T
            )
            hashes, buckets = np.uint32(0), []
            for shift in reversed(range(_MAX_NGRAM_ORDER)):
                hashes = (
                    hashes + symbols[shift : shift + _SPAN_CHARS]
                ) * _HASH_MULTIPLIER
                # The odd factor stops a letter plus trailing blank colliding with the letter alone.
                buckets.append(hashes * (2 * shift + 1) >> (32 - _BUCKET_BITS))
            yield np.concatenate(buckets, dtype=np.intp)


def _build_symbol_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookups: lowercase form (0 unless a letter or mark) and is-letter flag."""
    occurrences = np.bincount(code_points)
    symbols = np.zeros(len(occurrences), np.uint32)
    is_letter = np.zeros(len(occurrences), bool)
    for code_point in np.flatnonzero(occurrences):
        if unicodedata.category(character := chr(code_point))[0] in "LM":
            symbols[code_point], is_letter[code_point] = (
                ord(character.lower()[0]),
                character.isalpha(),
            )
    return symbols, is_letter


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in decode_in_chunks(texts, _CHUNK_BYTES):
                for buckets in _Spans(chunk).ngrams():
                    counts[lang] += np.bincount(buckets.ravel(), minlength=_NUM_BUCKETS)
            if len(counts) >= _MAX_BUFFERED_LANGUAGES:
                yield from _flush_counts(counts)
    yield from _flush_counts(counts)


def _flush_counts(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    while counts:
        lang, totals = counts.popitem()
        buckets = np.flatnonzero(totals[1:]) + 1
        langs = pa.repeat(lang, len(buckets))
        yield pa.record_batch(
            {"lang": langs, "bucket": buckets, "count": totals[buckets]}
        )


def _predict_languages(
    texts: list[str],
    previous: list[dict | None],
    block: _ModelBlock,
    penalty: float,
    is_last: bool,
) -> list[tuple]:
    """Predict each text's languages from those in `block` and in its `previous` prediction.

    A prediction carries state for the next block: `logs` holds the span log likelihoods of the
    selected languages, and `rest` the total odds of all others against the likeliest selected one.
    """
    predictions = [(0.0, [], None, 0.0)] * len(texts)
    spans = _Spans(texts)
    if not (block.languages and len(spans.owners)):
        return predictions
    ngram_log_probs = block.log_probabilities
    span_sums = [
        sum(ngram_log_probs.take(row, axis=0) for row in buckets)
        for buckets in spans.ngrams()
    ]
    # The three n-gram orders overlap, so average them to count as a single observation.
    log_probs = (
        np.concatenate(span_sums).T.astype(np.float64, order="C") / _MAX_NGRAM_ORDER
    )
    text_indices, starts, span_counts = np.unique(
        spans.owners, return_index=True, return_counts=True
    )
    previous = [
        previous[text_index] or {"mixture": [], "logs": b"", "rest": 0.0}
        for text_index in text_indices
    ]
    prev_log_probs = np.full(
        (max(len(pred["mixture"]) for pred in previous), log_probs.shape[1]), -np.inf
    )
    for pred, start, count in (
        zip(previous, starts, span_counts) if len(prev_log_probs) else ()
    ):
        text_log_probs = np.frombuffer(pred["logs"]).reshape(-1, count)
        prev_log_probs[: len(text_log_probs), start : start + count] = text_log_probs
    log_probs = np.concatenate([prev_log_probs, log_probs])
    evidence = _Evidence(
        np.maximum(log_probs - log_probs.max(axis=0), _MIN_SPAN_LOG_PROB),
        spans.letters,
        span_counts,
    )
    shares, odds = evidence.select_languages(penalty)
    dropped_odds = odds[: len(prev_log_probs)].max(axis=0, initial=0) * [
        pred["rest"] for pred in previous
    ]
    selected_odds = odds * (shares > 0)
    other_odds = (odds * (shares == 0)).sum(axis=0) + dropped_odds
    scores = np.minimum(
        1,
        shares.max(axis=0)
        * selected_odds.sum(axis=0)
        / (selected_odds.sum(axis=0) + other_odds),
    )
    residual_odds = other_odds / np.maximum(
        selected_odds.max(axis=0), np.exp(_MIN_SPAN_LOG_PROB)
    )
    for pos, (text_index, text_shares) in enumerate(zip(text_indices, shares.T)):
        ranked = np.argsort(-text_shares, kind="stable")[
            : np.count_nonzero(text_shares)
        ]
        langs = [share["lang"] for share in previous[pos]["mixture"]]
        langs += [None] * (len(prev_log_probs) - len(langs)) + list(block.languages)
        text_spans = slice(starts[pos], starts[pos] + span_counts[pos])
        log_prob_bytes = None if is_last else log_probs[ranked, text_spans].tobytes()
        predictions[text_index] = (
            scores[pos],
            [(langs[i], text_shares[i]) for i in ranked],
            log_prob_bytes,
            residual_odds[pos],
        )
    return predictions


class _Evidence:
    """Log likelihoods by language (rows) and span (columns). `counts` gives the spans per text."""

    def __init__(
        self, logs: np.ndarray, letter_counts: np.ndarray, counts: np.ndarray
    ) -> None:
        self.logs = logs
        self.letters = letter_counts
        self.counts = counts

    def select_languages(self, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Greedily select each text's languages. Return the shares and the single-language odds."""
        mono_scores = self._by_text(self.logs)
        shares = np.eye(len(mono_scores))[:, mono_scores.argmax(axis=0)]
        best_scores = mono_scores.max(axis=0)
        penalties = penalty + np.log(self.counts) / 2
        # The log likelihood is bounded by 0, where every span is assigned its best language.
        active = best_scores + penalties < 0
        ranks = np.zeros(mono_scores.shape, int)
        unrestricted_shares, _ = self._only(active).fit(
            np.ones_like(mono_scores)[:, active]
        )
        ranks[:, active] = np.argsort(
            np.argsort(-unrestricted_shares, axis=0, kind="stable"), axis=0
        )
        for num_languages in range(2, len(mono_scores) + 1):
            indices = np.flatnonzero(active)
            if not len(indices):
                break
            fitted_shares, log_likelihood = self._only(active).fit(
                ranks[:, indices] < num_languages
            )
            improved = log_likelihood - penalties[indices] > best_scores[indices]
            shares[:, indices[improved]], best_scores[indices[improved]] = (
                fitted_shares[:, improved],
                log_likelihood[improved],
            )
            active[indices] = improved & (log_likelihood + penalties[indices] < 0)
        return shares, np.exp(mono_scores - mono_scores.max(axis=0))

    def fit(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over each text's `allowed` languages. Return letter shares and log likelihoods."""
        likelihoods = np.exp(self.logs)
        proportions = allowed / allowed.sum(axis=0)
        for _ in range(_EM_STEPS):
            responsibilities = likelihoods * np.repeat(proportions, self.counts, axis=1)
            marginals = responsibilities.sum(axis=0)
            responsibilities /= marginals
            proportions = self._by_text(responsibilities) / self.counts
        shares = self._by_text(responsibilities * self.letters) / self._by_text(
            self.letters
        )
        return shares, self._by_text(np.log(marginals))

    def _only(self, texts: np.ndarray) -> "_Evidence":
        span_mask = np.repeat(texts, self.counts)
        return _Evidence(
            self.logs.compress(span_mask, axis=1),
            self.letters[span_mask],
            self.counts[texts],
        )

    def _by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.counts) - self.counts, axis=-1)
