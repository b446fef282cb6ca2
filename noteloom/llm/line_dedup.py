"""Removes repeated runs of lines by winnowing (Schleimer et al., 2003), with built-in functions.

1. Lines are hashed. A *window* is the shortest stretch from a line on that is long enough to count
   as a run, and the smallest hash of each window is a *fingerprint*. Every run holds a whole
   window, so all copies of a run are certain to select the same fingerprint.
2. The positions of equal fingerprints are joined. A fingerprint with one position drops out.
3. Each match is extended to the left and to the right, up to the length of a window. Positions
   with equal extensions are compared with the earliest of them, never with each other, so a common
   line costs no more than its occurrences. Fingerprints lie at most a window apart, and so their
   extensions chain into the whole repeated run.
4. The lines of the later runs are deleted.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteloom.llm.groups import with_group_values
from noteloom.llm.rows import document_key, pack_rows, unpack_rows
from noteloom.scaling.scratch import materialize

_WHITESPACE_CHARS = " \t\v\f\r"


class MinRunLength(NamedTuple):
    """Consecutive lines count as a run from this many `lines` on, or from this many `words`."""

    lines: int = 3
    words: int = 50

    @property
    def reach(self) -> int:
        """How many lines a match is extended by. It is at least one, to span blank lines."""
        return max(1, self.lines - 1)

    def reached_by(self, span: Column) -> Column:
        """Null if the span holds a null, which stands for a line beyond the text."""
        words = F.aggregate(span, F.lit(0), lambda total, line: total + line["words"])
        return F.when(
            words.isNotNull(), (F.size(span) >= self.lines) | (words >= self.words)
        )


def remove_repeated_runs(
    docs: DataFrame,
    shortest: MinRunLength = MinRunLength(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every row of `docs` without the runs that occurred before, and with `removed_lines`.

    "Before" means in a document with a smaller id or further up in the same one. Null ids come
    last, and documents with the same id are ordered by a hash of their text. Rows with the same id
    and text are one document: they get the same result and don't displace each other.

    Lines end at LF and are compared without the blanks around them. Blank lines neither count nor
    break a run, and go only with the run around them. Null and empty texts stay as they are, a text
    that loses every line becomes empty, and long texts are read whole. Other columns are kept,
    except one named `removed_lines`. An empty table gives an empty result.
    """
    numbers = F.explode(F.sequence("first_line", "last_line")).alias("number")
    doomed = (
        find_repeated_spans(docs, shortest, id_col, text_col)
        .select("doc", numbers)
        .groupBy("doc")
        .agg(F.collect_set("number").alias("doomed"))
    )
    text = F.col("row")[text_col]
    lines = F.col("lines")
    touched = F.isnotnull("doomed")
    marked = (
        pack_rows(docs, document_key(id_col, text_col))
        .join(doomed, "doc", "left")
        .withColumn("lines", F.when(touched, F.split(text, "\n")))
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "doomed")
    rest = F.array_join(F.transform(kept, lambda number: lines[number]), "\n")
    return unpack_rows(
        marked,
        **{text_col: F.when(touched, rest).otherwise(text)},
        removed_lines=F.when(touched, F.size("doomed")).otherwise(0),
    )


def find_repeated_spans(
    docs: DataFrame,
    shortest: MinRunLength = MinRunLength(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Overlapping spans that together cover all repeated runs.

    A span has its `doc`, its `first_line` and `last_line` from 0, and the place of its `original`.
    """
    if min(shortest) < 1:
        raise ValueError("a run has at least one line and one word")
    hashed = docs.select(
        document_key(id_col, text_col), _hash_lines(text_col, shortest)
    )
    winnowed = materialize(
        hashed.withColumn("picks", _window_minima(F.col("lines"), shortest))
    )
    positions = winnowed.select(
        "doc", F.inline(_with_context(F.col("lines"), shortest))
    )
    matches = with_group_values(
        positions,
        "fingerprint",
        "doc",
        having=F.col("positions") > 1,
        positions=F.count("*"),
    )
    spans = materialize(
        matches.select("doc", F.inline(_extend_runs(F.col("context"), shortest)))
    )
    start = F.struct("doc", F.col("first_line").alias("line"))
    end = F.struct("doc", F.col("last_line").alias("line"))
    return (
        with_group_values(spans, "run", "doc", original=F.min(end))
        .filter(F.col("original") < start)
        .drop("run")
    )


def _hash_lines(text_col: str, shortest: MinRunLength) -> Column:
    def describe(line: Column, number: Column) -> Column:
        words = F.size(F.split(line, r"\s+", shortest.words))
        fields = (
            F.xxhash64(line).alias("hash"),
            number.alias("number"),
            words.alias("words"),
        )
        return F.when(line != "", F.struct(*fields))

    trimmed = F.transform(
        F.split(text_col, "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE_CHARS))
    )
    return F.array_compact(F.transform(trimmed, describe)).alias("lines")


def _slice_lines(lines: Column, first: Column, last: Column) -> Column:
    # `slice` would copy all lines of the document for each call.
    return F.transform(F.sequence(first, last), lambda index: F.get(lines, index))


def _window_minima(lines: Column, shortest: MinRunLength) -> Column:
    """The indexes of the lines that have the smallest hash of some window."""

    def minimum_from(_: Column, start: Column) -> Column:
        spans = [
            _slice_lines(lines, start, start + more) for more in range(shortest.lines)
        ]
        window = F.coalesce(
            *[F.when(shortest.reached_by(span), span) for span in spans]
        )
        placed = F.transform(
            window,
            lambda line, offset: F.struct(
                line["hash"], (start + offset).alias("index")
            ),
        )
        return F.array_min(placed)["index"]

    return F.array_distinct(F.array_compact(F.transform(lines, minimum_from)))


def _with_context(lines: Column, shortest: MinRunLength) -> Column:
    """Each fingerprint with the lines that an extension can reach."""
    reach = shortest.reach
    return F.transform(
        "picks",
        lambda index: F.struct(
            lines[index]["hash"].alias("fingerprint"),
            _slice_lines(lines, index - reach, index + reach).alias("context"),
        ),
    )


def _extend_runs(context: Column, shortest: MinRunLength) -> Column:
    """The runs around the middle line of `context` that are no longer than a window can be."""

    def extend(left: int, right: int) -> Column:
        span = F.slice(context, shortest.reach + 1 - left, left + 1 + right)
        run = F.struct(
            F.xxhash64(span["hash"]).alias("run"),
            span[0]["number"].alias("first_line"),
            span[left + right]["number"].alias("last_line"),
        )
        return F.when(shortest.reached_by(span), run)

    most = shortest.reach + 1
    runs = [extend(left, right) for left in range(most) for right in range(most - left)]
    return F.array_compact(F.array(*runs))
