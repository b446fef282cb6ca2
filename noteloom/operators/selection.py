"""Selects notes, sections and links in bulk for tables of filters or requests.

To avoid a cross join, each filter gets a blocking key (the `anchor` column): an index term that
every matching note must have. Notes are joined to filters on their index terms, and only those
candidate pairs are evaluated. A folder pattern with a leading wildcard uses its rarest trigram.
Filters with no required term can match any note, so they are joined separately, which keeps
predicate pushdown available for the other filters.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noteloom.functions import paths
from noteloom.functions.text import trim
from noteloom.operators.links import get_title_owners
from noteloom.scaling.scratch import materialize
from noteloom.scaling.skew import semi_join, lookup
from noteloom.schemas import SECTION_KINDS, section_kind

_PREFIX_LENGTHS = (1, 2, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128)
_MAX_SCAN_FILTERS = 64
# Regexes for parsing LIKE patterns: a run without wildcards, and a backslash-escaped character.
_LITERAL_RUN = r"(?s)(?:\\.|[^%_\\])++"
_ESCAPED = r"(?s)\\(.)"


def filters_of_kind(saved_filters: DataFrame, kind: str) -> DataFrame:
    return saved_filters.filter(F.col("filter_kind") == kind)


def requests_of_kind(note_requests: DataFrame, kind: str) -> DataFrame:
    return note_requests.filter(F.col("request_kind") == kind)


def requested_note_ids(note_requests: DataFrame, kind: str) -> DataFrame:
    """Return the distinct non-null `note_id` values in requests of the given kind."""
    return requests_of_kind(note_requests, kind).select("note_id").dropna().distinct()


def _index_term(kind: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{kind}:"), value)


def prefix_terms(path: Column) -> Column:
    """Return the empty term, which all paths share, followed by fixed-length prefix terms."""
    lengths = F.filter(
        F.lit(list(_PREFIX_LENGTHS)), lambda length: length <= F.length(path)
    )
    prefixes = F.transform(
        lengths, lambda length: _index_term("start", F.left(path, length))
    )
    return F.array_prepend(prefixes, "")


def trigram_terms(text: Column) -> Column:
    """Return an index term for each distinct character trigram in `text`."""
    end_positions = F.filter(F.sequence(F.lit(0), F.length(text)), lambda end: end >= 3)
    trigrams = F.transform(
        end_positions,
        lambda end: _index_term("gram", F.substr(text, end - 2, F.lit(3))),
    )
    return F.array_distinct(trigrams)


def path_terms(path: Column) -> Column:
    """Return index terms for the full path, its depth and each of its directories."""
    return F.array_union(
        F.array(
            _index_term("path", path),
            _index_term("depth", paths.depth(path).cast("string")),
        ),
        F.transform(
            paths.directories(path), lambda name: _index_term("directory", name)
        ),
    )


def _folder() -> Column:
    return F.coalesce("folder_path", F.lit(""))


def _folder_literal_prefix() -> Column:
    return F.regexp_extract(_folder(), paths.FOLDER_LITERAL_PATTERN, 0)


def _folder_trigrams() -> Column:
    literals = F.regexp_extract_all(
        F.concat(_folder(), F.lit("%")), F.lit(_LITERAL_RUN), 0
    )
    trigrams = F.transform(
        literals,
        lambda literal: trigram_terms(F.regexp_replace(literal, _ESCAPED, "$1")),
    )
    return F.array_distinct(F.flatten(trigrams))


def required_folder_terms() -> Column:
    """Return the terms a `folder_path` requires: its prefix, plus trigrams if it has wildcards."""
    longest_prefix = F.slice(prefix_terms(_folder_literal_prefix()), -1, 1)
    has_wildcards = _folder_literal_prefix() != _folder()
    return F.when(
        has_wildcards, F.concat(longest_prefix, _folder_trigrams())
    ).otherwise(longest_prefix)


def required_path_terms() -> Column:
    """Return the terms a path filter requires, with the typically most selective ones first."""
    depth = F.col("path_depth").cast("string")
    required_terms = (
        _index_term("path", "exact_path"),
        _index_term("directory", "dir_name"),
        _index_term("depth", depth),
    )
    return F.array_compact(F.array(*required_terms, F.lit("")))


def select_rarest_terms(
    candidate_terms: DataFrame, term_counts: DataFrame, key: str
) -> DataFrame:
    """For each `key`, select the `anchor` in `candidate_terms` with the lowest total `count`."""
    totals = term_counts.groupBy("anchor").agg(F.sum("count").alias("count"))
    rarest_term = F.min(F.struct(F.zeroifnull("count"), "anchor"))["anchor"].alias(
        "anchor"
    )
    return (
        lookup(candidate_terms, totals, "anchor", "left").groupBy(key).agg(rarest_term)
    )


def with_folder_patterns(folders: DataFrame) -> DataFrame:
    """Add the `literal` prefix and, where needed, the LIKE `pattern` for `matches_folder`."""
    pattern = F.when(
        _folder_literal_prefix() != _folder(), paths.folder_pattern(_folder())
    )
    return folders.withColumns(
        {"literal": _folder_literal_prefix(), "pattern": pattern}
    )


def matches_folder(path: Column) -> Column:
    """Check a path against a folder filter. Plain prefixes skip LIKE, which compiles per row."""
    matches_pattern = F.col("pattern").isNull() | F.like(path, F.col("pattern"))
    return F.when(path.startswith(F.col("literal")), matches_pattern)


def matches_path(path: Column) -> Column:
    """Check a path against `exact_path`, `path_depth` and `dir_name`, ignoring null criteria."""
    dir_name = F.col("dir_name")
    dir_level = F.col("dir_level")
    directories = paths.directories(path)
    matches_directory = (
        F.when(dir_name.isNull(), True)
        .when(dir_level.isNull(), F.array_contains(directories, dir_name))
        .when(dir_level >= 1, F.get(directories, dir_level - 1) == dir_name)
    )
    matches_depth = F.col("path_depth").isNull() | (
        F.col("path_depth") == paths.depth(path)
    )
    return matches_directory & matches_depth & (F.coalesce("exact_path", path) == path)


def _pushdown_predicate(path: Column, term: str) -> Column:
    """Return a simple predicate for scan pushdown that holds for every path with `term`."""
    kind, _, value = term.partition(":")
    predicates = {
        "start": path.startswith(value),
        "path": path == value,
        "depth": F.lit(True),
    }
    return predicates.get(kind, path.contains(value))


def _join_on_index_terms(
    df: DataFrame, path: Column, index_terms: Column, filters: DataFrame
) -> DataFrame:
    """Join each row to the `filters` whose `anchor` is empty or in its path's `index_terms`."""
    filter_terms = [
        row[0]
        for row in filters.select("anchor").distinct().take(_MAX_SCAN_FILTERS + 1)
    ]
    can_push_down = len(filter_terms) <= _MAX_SCAN_FILTERS
    predicates = [
        _pushdown_predicate(path, term) for term in sorted(filter_terms) if term
    ]
    prefiltered = df.filter(reduce(or_, predicates, F.lit(not can_push_down)))
    keyed = prefiltered.withColumn("anchor", F.explode(F.array_remove(index_terms, "")))
    if "" in filter_terms or not can_push_down:
        keyed = keyed.union(df.withColumn("anchor", F.lit("")))
    return lookup(keyed, filters, "anchor").drop("anchor")


def folder_candidates(df: DataFrame, folders: DataFrame, path: Column) -> DataFrame:
    """Return the candidate (row, folder) pairs for `join_folder_filters` to evaluate."""
    keyed_folders = folders.withColumn("anchor", required_folder_terms()[0])
    index_terms = prefix_terms(path)
    unprefixed_folders = (
        folders.filter(_folder_literal_prefix() == "").select("folder_path").distinct()
    )
    candidate_terms = unprefixed_folders.withColumn(
        "anchor", F.explode(_folder_trigrams())
    )
    if not candidate_terms.isEmpty():
        trigrams = df.select(F.explode(trigram_terms(path)).alias("anchor"))
        rarest_terms = select_rarest_terms(
            candidate_terms, trigrams.groupBy("anchor").count(), "folder_path"
        )
        rarest_terms = materialize(rarest_terms.withColumnRenamed("anchor", "rarest"))
        keyed_folders = lookup(keyed_folders, rarest_terms, "folder_path", "left")
        keyed_folders = keyed_folders.withColumn(
            "anchor", F.coalesce("rarest", "anchor")
        ).drop("rarest")
        index_terms = F.concat(index_terms, trigram_terms(path))
    return _join_on_index_terms(
        df, path, index_terms, with_folder_patterns(keyed_folders)
    )


def join_folder_filters(
    df: DataFrame, folders: DataFrame, path_column: str = "file_path"
) -> DataFrame:
    """Join each row to the `folders` whose `folder_path` matches the start of its path.

    Matching uses SQL LIKE with a trailing '%': % and _ are wildcards, a backslash escapes the next
    character, no path separator is appended, and a null folder matches every path.
    """
    candidates = folder_candidates(df, folders, F.col(path_column))
    return candidates.filter(matches_folder(F.col(path_column))).drop(
        "literal", "pattern"
    )


def join_path_filters(notes: DataFrame, filters: DataFrame) -> DataFrame:
    """Join each note to the filters whose non-null criteria it meets.

    The criteria are `exact_path`, `path_depth` and `dir_name` (optionally at a given `dir_level`).
    """
    path = F.col("file_path")
    keyed_filters = filters.withColumn("anchor", required_path_terms()[0])
    return _join_on_index_terms(notes, path, path_terms(path), keyed_filters).filter(
        matches_path(path)
    )


def resolve_request_titles(notes: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolve each request's `title` to a `note_id`, ignoring case and surrounding whitespace.

    Ties are broken by the smallest path, as in link resolution. Unmatched titles resolve to null.
    """
    title_lookup = get_title_owners(notes).select(
        "title_key", F.col("owner.id").alias("note_id")
    )
    keyed_requests = requests.withColumn("title_key", F.lower(trim(F.col("title"))))
    return lookup(keyed_requests, title_lookup, "title_key", "left").drop("title_key")


def section_partitions(requests: DataFrame) -> DataFrame:
    """Return each request's `note_id` with every partition `kind` for its `section_type`."""
    section_type = F.col("section_type")
    all_kinds = F.lit(list(SECTION_KINDS))
    kinds = F.when(section_type.isNull(), all_kinds).otherwise(
        F.array(section_kind(section_type))
    )
    return requests.select("note_id", F.explode(kinds).alias("kind"))


def requested_sections(sections: DataFrame, requests: DataFrame) -> DataFrame:
    """Return sections requested by `note_id` and optional `section_type`, without duplicates."""
    distinct_requests = requests.select("note_id", "section_type").distinct()
    is_any_type = F.col("section_type").isNull()
    whole_note_requested = F.bool_or(is_any_type).over(Window.partitionBy("note_id"))
    disjoint_requests = distinct_requests.withColumn(
        "whole", whole_note_requested
    ).filter(is_any_type | ~F.col("whole"))
    return (
        lookup(sections, disjoint_requests, "note_id")
        .filter(is_any_type | (F.col("section_type") == F.col("type")))
        .select(*sections.columns)
    )


def neighbors(relationships: DataFrame, note_ids: DataFrame) -> DataFrame:
    """Return the outgoing ('out') and incoming ('in') edges of the given notes."""

    def build_edge_struct(
        direction: str, note_prefix: str, neighbor_prefix: str
    ) -> Column:
        return F.struct(
            F.lit(direction).alias("direction"),
            F.col(f"{note_prefix}_node_id").alias("note_id"),
            F.col(f"{neighbor_prefix}_node_id").alias("neighbor_id"),
            F.col(f"{neighbor_prefix}_node_title").alias("neighbor_title"),
        )

    both_directions = F.inline(
        F.array(
            build_edge_struct("out", "start", "end"),
            build_edge_struct("in", "end", "start"),
        )
    )
    edges = relationships.select(
        F.col("id").alias("relationship_id"), both_directions, "context", "section"
    )
    return semi_join(edges, "note_id", note_ids)


def draw_sample(notes: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample notes uniformly without replacement, numbering them in the `draw` column.

    The sample depends only on the note ids and `seed`.
    """
    sort_key = F.md5(F.concat(F.lit(str(seed)), "id")).alias("lot")
    # Rank only the ids, so the content of unsampled notes is never shuffled.
    sampled_ids = (
        notes.select(sort_key, "id")
        .orderBy("lot", "id")
        .limit(size)
        .agg(F.sort_array(F.collect_list(F.struct("lot", "id"))).alias("lots"))
        .select(F.posexplode("lots.id").alias("index", "id"))
    )
    return (
        notes.join(sampled_ids, "id")
        .withColumn("draw", F.col("index") + 1)
        .drop("index")
    )
