import random

import pytest

from noteloom.llm.line_dedup import MinRunLength, remove_repeated_runs
from tests.llm.support import (
    TEXT_SCHEMA,
    sort_rows,
    preserves_conflicting_columns,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
    words,
)


def brute_force_dedup(docs: list[tuple], min_length: MinRunLength) -> list[tuple]:
    """Deduplicate lines by checking every run of every length for an earlier occurrence."""
    first_seen_end, results = {}, []
    for doc_id, text in sorted(docs):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for end, last in enumerate(nonblank_indices, 1):
            for start, first in enumerate(nonblank_indices[:end]):
                run = tuple(
                    lines[index].strip() for index in nonblank_indices[start:end]
                )
                is_long_enough = (
                    len(run) >= min_length.lines
                    or len(" ".join(run).split()) >= min_length.words
                )
                if is_long_enough and first_seen_end.setdefault(run, (doc_id, last)) < (
                    doc_id,
                    first,
                ):
                    removed_indices.update(range(first, last + 1))
        retained_lines = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        results.append((doc_id, "\n".join(retained_lines), len(removed_indices)))
    return sort_rows(results)


@pytest.mark.parametrize(
    "shortest", [MinRunLength(3, 9), MinRunLength(5, 14), MinRunLength(1, 50)]
)
def test_removes_all_but_first_occurrence_of_each_run(spark, shortest):
    rng = random.Random(1)
    line_pool = [words(rng, rng.choice([1, 1, 2, 3, 5, 10])) for _ in range(14)]
    line_pool += ["", "  ", f" {line_pool[0]}\r"]
    docs = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 16)))) for n in range(150)
    ]
    docs += [(200 + n, f"{line_pool[n]}\n{text}\nthe end {n}") for n, text in docs[:10]]
    result_df = remove_repeated_runs(table(spark, TEXT_SCHEMA, docs), shortest)
    assert collect_sorted_tuples(
        result_df, "doc_id", "text", "removed_lines"
    ) == brute_force_dedup(docs, shortest)


def test_edge_case_rows(spark):
    passage = words(random.Random(2), 50)
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    cases = [
        (1, "a\nb\nc", "a\nb\nc"),
        (1, "a\nb\nc", "a\nb\nc"),
        (2, "x\na\n\nb\nc\n\ny", "x\n\ny"),
        (3, "a\nb\nonly two", "a\nb\nonly two"),
        (4, f"{passage}\nagain\n{passage}", f"{passage}\nagain"),
        (5, "z\n" * 8, "z\n" * 3),
        (6, None, None),
        (7, "", ""),
        (8, long_text, long_text),
        (9, "line 29997\nline 29998\nline 29999\nnew", "new"),
        (None, "a\nb\nc", ""),
    ]
    docs_df = with_conflicting_columns(
        table(spark, TEXT_SCHEMA, [case[:2] for case in cases])
    )
    rows = remove_repeated_runs(
        docs_df.withColumn("removed_lines", docs_df.text)
    ).collect()
    assert sort_rows((row.doc_id, row.text) for row in rows) == sort_rows(
        c[::2] for c in cases
    )
    assert sum(row.removed_lines for row in rows) == 16
    assert preserves_conflicting_columns(rows)


def test_deduplicates_runs_across_texts_with_same_id(spark):
    docs_df = table(spark, TEXT_SCHEMA, [(1, "a\nb\nc\nd"), (1, "a\nb\nc\ne")])
    assert collect_sorted_tuples(remove_repeated_runs(docs_df), "removed_lines") == [
        (0,),
        (3,),
    ]


def test_empty_table(spark):
    assert remove_repeated_runs(table(spark, TEXT_SCHEMA, [])).collect() == []
