import hashlib
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from noteloom.llm.chunk_memo import (
    Chunker,
    SummaryCache,
    TextSummary,
    Summary,
    summarize_shared_chunks,
)
from noteloom.llm.fill_in_middle import (
    InfillingConfig,
    Sentinels,
    fill_in_middle,
    restore_text,
)
from tests.llm.support import (
    TEXT_SCHEMA,
    sort_rows,
    preserves_conflicting_columns,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
    words,
)

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"[^ \t-\r]+[ \t-\r]*|[ \t-\r]+",
    "char": r"(?s).",
}
TINY_CHUNKER = Chunker(min_bytes=32, bits=3, max_bytes=48)
RESULT_COLUMNS = ("doc_id", "n", "form", "prefix_chars", "middle_chars", "output")


def reference_fill_in_middle(
    doc_id: int | None, text: str | None, config: InfillingConfig
) -> tuple:
    units = re.findall(UNIT_PATTERNS[config.unit], text := text or "")
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= config.percent:
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    form = "spm" if draws[3] % 100 < config.spm_percent else "psm"
    context = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return doc_id, len(units), form, len(prefix), len(middle), f"{context}<M>{middle}"


def make_random_text(rng: random.Random, num_lines: int) -> str:
    return "\n".join(
        words(rng, rng.randint(0, 12), "abcdé語😀") for _ in range(num_lines)
    )


def split_into_chunks(chunker: Chunker, *texts: str) -> list[list[bytes]]:
    return list(chunker.split(pa.array([text.encode() for text in texts], pa.binary())))


@pytest.mark.parametrize(
    "how",
    [
        InfillingConfig(seed=7),
        InfillingConfig(
            "word", seed=1, percent=70, spm_percent=20, chunker=TINY_CHUNKER
        ),
        InfillingConfig("char", chunker=TINY_CHUNKER, memo_bytes=0),
        InfillingConfig("line", chunker=TINY_CHUNKER, memo_bytes=100),
    ],
)
def test_output_matches_reference_and_round_trips(spark, how):
    rng = random.Random(3)
    passage = make_random_text(rng, 40)
    edge_cases = [
        None,
        "",
        "\n",
        "\n\n\n",
        "x",
        "a\r\nb c\n",
        "a <M> b\nc",
        "<\nP>\n<S\n>",
        "\0\n\0",
    ]
    texts = [*edge_cases * 4, "y" * 100_000, make_random_text(rng, 20_000)]
    texts += [
        make_random_text(rng, rng.randint(0, 9)) + passage + make_random_text(rng, 3)
        for _ in range(60)
    ]
    rows = [
        *enumerate(texts),
        (None, passage),
        (-5, passage),
        (-5, passage),
        (-5, "other\ntext"),
    ]
    result_df = fill_in_middle(table(spark, TEXT_SCHEMA, rows).repartition(3), how)
    result_df = result_df.withColumn(
        "restored", restore_text(F.col("output"), F.col("form"))
    )
    expected = [(*reference_fill_in_middle(*row, how), row[1] or "") for row in rows]
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS, "restored") == sort_rows(
        expected
    )


@given(st.text("ab \n\té語😀", max_size=300), st.sampled_from(sorted(UNIT_PATTERNS)))
def test_unit_offsets_are_correct_across_chunk_boundaries(text, unit):
    (chunks,) = split_into_chunks(TINY_CHUNKER, text)
    summary = TextSummary([Summary.of(chunk, unit) for chunk in chunks], unit)
    units = re.findall(UNIT_PATTERNS[unit], text)
    assert b"".join(chunks) == text.encode() and summary.units == len(units)
    for num_units in range(len(units) + 1):
        assert summary.chars_in(num_units) == len("".join(units[:num_units]))


def test_chunking_is_shift_resistant():
    rng = random.Random(1)
    passage = make_random_text(rng, 3000)
    original, shifted, repeated = split_into_chunks(
        Chunker(), passage, f"a new start {passage}", passage
    )
    assert repeated == original and len(set(original) - set(shifted)) <= 2
    assert all(128 <= len(chunk) <= 2048 for chunk in original[:-1])
    cache = SummaryCache("line", [])
    for chunk in original + shifted:
        cache.summary(chunk)
    assert cache.hits >= len(original) - 2


@pytest.mark.parametrize("own_bytes", [0, 1 << 20])
def test_summary_cache_handles_hash_collisions(own_bytes):
    cache = SummaryCache(
        "line", [Summary.of(b"a\nb\nc", "line")], own_bytes, digest=len
    )
    chunks = [b"a\nb\nc", b"abcde", b"a\nb", b"abc", b"a\nb"]
    assert [cache.summary(chunk).boundaries for chunk in chunks] == [2, 0, 1, 0, 1]
    assert cache.hits == 1


def test_shared_cache_keeps_most_frequent_chunks_within_size_limit(spark):
    texts = ["often\nshared"] * 9 + ["twice\nshared"] * 2 + ["only once", None, ""]
    docs_df = table(spark, "text string", zip(texts)).repartition(4)
    expected = [(b"often\nshared", 1, 12), (b"twice\nshared", 1, 12)]
    assert (
        collect_sorted_tuples(
            summarize_shared_chunks(docs_df, "line", TINY_CHUNKER), "*"
        )
        == expected
    )
    assert (
        collect_sorted_tuples(
            summarize_shared_chunks(
                docs_df, "line", TINY_CHUNKER, TINY_CHUNKER.max_bytes
            ),
            "*",
        )
        == expected[:1]
    )


def test_handles_extra_columns_invalid_utf8_and_empty_tables(spark):
    docs_df = with_conflicting_columns(table(spark, TEXT_SCHEMA, [(1, "a\nb\n")]))
    rows = fill_in_middle(
        docs_df.withColumns({"cuts": F.lit(1), "FORM": F.lit(2)})
    ).collect()
    assert (
        preserves_conflicting_columns(rows)
        and rows[0].cuts == 1
        and rows[0].form in ("psm", "spm")
    )
    assert fill_in_middle(docs_df.limit(0)).collect() == []
    # Deliberately invalid UTF-8.
    malformed_df = spark.sql(r"SELECT 1 AS doc_id, string(X'61FF0A62') AS text")
    restored_df = fill_in_middle(malformed_df).select(
        restore_text(F.col("output"), F.col("form"))
    )
    assert restored_df.first()[0] == "a�\nb"


def test_texts_are_not_shuffled(spark):
    result_df = fill_in_middle(table(spark, TEXT_SCHEMA, [(1, "a\nb")]))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "marks", [("<a>", "<a>", "<b>"), ("##", "<s>", "<m>"), ("", "<s>", "<m>")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)
