"""Applies the fill-in-the-middle (FIM) transform for autoregressive models (Bavarian et al., 2022).

Each text is split at two unit boundaries into prefix, middle and suffix, and the middle moves to
the end. Split points come from the cached chunk summaries of `chunk_memo`. Texts are never shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass, field
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from noteloom.llm.batches import to_utf8_bytes
from noteloom.llm.chunk_memo import (
    CACHE_BYTES,
    UNIT_BOUNDARY_PATTERNS,
    Chunker,
    SummaryCache,
    TextSummary,
    Summary,
    summarize_shared_chunks,
)
from noteloom.llm.rows import pack_rows, unpack_rows

PLAIN, PSM, SPM = "plain", "psm", "spm"

_SPLIT_TYPE = pa.struct(
    dict.fromkeys(["n", "prefix_chars", "middle_chars"], pa.int64())
)


@dataclass(frozen=True)
class Sentinels:
    """Tokens that precede the three parts. They must not overlap, or parsing would be ambiguous."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        for (i, left), (j, right) in product(enumerate(astuple(self)), repeat=2):
            overlaps = any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            )
            if overlaps or (i != j and left in right):
                raise ValueError(f"the sentinels {left!r} and {right!r} can overlap")


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for splitting and reordering texts. Vary `seed` for new splits, e.g. per epoch."""

    unit: str = "line"
    """'line' (including its line feed), 'word' (including trailing ASCII whitespace) or 'char'."""
    seed: int = 0
    percent: int = 100
    """Percentage of documents to transform."""
    spm_percent: int = 50
    """Percentage of transformed documents that use suffix-prefix-middle (SPM) order."""
    sentinels: Sentinels = field(default_factory=Sentinels)
    chunker: Chunker = field(default_factory=Chunker)
    memo_bytes: int = CACHE_BYTES
    """Size limit of the broadcast chunk cache. 0 disables it, so the texts are read only once."""

    def __post_init__(self) -> None:
        if self.unit not in UNIT_BOUNDARY_PATTERNS:
            raise ValueError(
                f"the unit must be one of {sorted(UNIT_BOUNDARY_PATTERNS)}, not {self.unit!r}"
            )


def fill_in_middle(
    docs: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each row's unit count `n`, `form`, `prefix_chars`, `middle_chars` and `output` text.

    Split points and form depend only on the seed, id and text, so duplicate rows get the same result.
    Equal split points give an empty middle. A text that is empty, contains a sentinel or isn't
    sampled stays 'plain', with null lengths. Null ids and texts are treated as empty, invalid UTF-8
    becomes U+FFFD, and texts may have any length. Other columns are preserved unless they share a
    name with an output column. Empty input gives an empty result.
    """
    text = to_utf8_bytes(F.col("row")[text_col]).cast("string")
    first_rand, second_rand, sample_rand, form_rand = _seeded_random_ints(
        F.col("row")[id_col], config.seed
    )
    split_docs = pack_rows(docs).withColumn(
        "cuts",
        _make_split_locator(docs.select(text_col), config)(
            text, first_rand, second_rand
        ),
    )

    sentinels = config.sentinels
    is_plain = (text == "") | (sample_rand % 100 >= config.percent)
    for sentinel in astuple(sentinels):
        is_plain |= text.contains(sentinel)
    form = (
        F.when(is_plain, PLAIN)
        .when(form_rand % 100 < config.spm_percent, SPM)
        .otherwise(PSM)
    )

    prefix_chars = F.col("cuts.prefix_chars")
    middle_chars = F.col("cuts.middle_chars")
    prefix = F.concat(F.lit(sentinels.prefix), F.left(text, prefix_chars))
    middle = F.concat(
        F.lit(sentinels.middle), F.substr(text, prefix_chars + 1, middle_chars)
    )
    suffix = F.concat(
        F.lit(sentinels.suffix), F.substr(text, prefix_chars + middle_chars + 1)
    )
    return unpack_rows(
        split_docs.withColumn("form", form),
        n=F.col("cuts.n"),
        form=F.col("form"),
        prefix_chars=F.when(F.col("form") != PLAIN, prefix_chars),
        middle_chars=F.when(F.col("form") != PLAIN, middle_chars),
        output=F.when(F.col("form") == PSM, F.concat(prefix, suffix, middle))
        .when(F.col("form") == SPM, F.concat(suffix, prefix, middle))
        .otherwise(text),
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from an `output` and its `form`."""

    def extract_between(opening: str, closing: str) -> Column:
        return F.substring_index(F.substring_index(output, closing, 1), opening, -1)

    middle = F.substring_index(output, sentinels.middle, -1)
    psm_parts = (
        extract_between(sentinels.prefix, sentinels.suffix),
        middle,
        extract_between(sentinels.suffix, sentinels.middle),
    )
    spm_parts = (
        extract_between(sentinels.prefix, sentinels.middle),
        middle,
        extract_between(sentinels.suffix, sentinels.prefix),
    )
    return (
        F.when(form == PSM, F.concat(*psm_parts))
        .when(form == SPM, F.concat(*spm_parts))
        .otherwise(output)
    )


def _seeded_random_ints(key: Column, seed: int) -> list[Column]:
    """Derive four unsigned 32-bit integers from the leading bytes of the SHA-256 of `seed:key`."""
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), key.cast("string")), 256)
    return [
        F.conv(F.substring(digest, start, 8), 16, 10).cast("long")
        for start in (1, 9, 17, 25)
    ]


def _make_split_locator(
    texts: DataFrame, config: InfillingConfig
) -> Callable[..., Column]:
    """Build a UDF mapping a text and two random ints to its unit count and prefix/middle lengths."""
    summaries = []
    if config.memo_bytes:
        summaries_df = summarize_shared_chunks(
            texts, config.unit, config.chunker, config.memo_bytes
        )
        summaries = summaries_df.toArrow().to_pylist()
    broadcast_summaries = texts.sparkSession.sparkContext.broadcast(summaries)

    def locate_splits(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cache = SummaryCache(
            config.unit, [Summary(**row) for row in broadcast_summaries.value]
        )
        for text_batch, first_rands, second_rands in batches:
            splits = []
            for chunks, *rands in zip(
                config.chunker.split(text_batch),
                first_rands.tolist(),
                second_rands.tolist(),
            ):
                text_summary = TextSummary(
                    list(map(cache.summary, chunks)), config.unit
                )
                start, end = sorted(
                    text_summary.chars_in(rand % (text_summary.units + 1))
                    for rand in rands
                )
                splits.append((text_summary.units, start, end - start))
            yield pa.array(splits, _SPLIT_TYPE)

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each use of the result.
    udf = F.arrow_udf(locate_splits, from_arrow_type(_SPLIT_TYPE)).asNondeterministic()
    return lambda text, first_rand, second_rand: udf(
        text.cast("binary"), first_rand, second_rand
    )
