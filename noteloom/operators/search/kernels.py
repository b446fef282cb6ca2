"""What one task does in a search: score its block of rows against a block of queries.

Unless a ranking has its own scorer, queries have a `vector` and rows an `embedding`. Two optional
pairs of columns restrict which rows a query sees: `folder_path` with `note_path`, and `cells`
with `cell`.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from noteloom.functions.matrices import (
    SCORE_STEP,
    round_scores,
    run_starts,
    squared_norms,
    steps_for,
    to_matrix,
    unit_rows,
)
from noteloom.functions.paths import FOLDER_LITERAL

TIE_MARGIN = 3 * SCORE_STEP
"""A row may score this much below a rounded bar and still tie with it."""

_LOWEST_SCORE = np.finfo(np.float64).min
_LIKE_PART = re.compile(r"\\?.", re.DOTALL)
_WILDCARDS = {"%": ".*", "_": "."}


Scorer = Callable[[np.ndarray], np.ndarray]
"""Gives the queries at some positions a line of scores each, one for every row of a block."""


def by_similarity(queries: pa.Table, rows: pa.Table) -> Scorer:
    """1 minus the Euclidean distance, by one matrix product."""
    stored = to_matrix(rows["embedding"])
    stored_norms = squared_norms(stored)

    def score(askers: np.ndarray) -> np.ndarray:
        asked = to_matrix(queries["vector"].take(askers))
        asked_norms = squared_norms(asked)
        squares = (-2 * asked) @ stored.T
        squares += stored_norms
        squares += asked_norms[:, None]
        # The product loses most digits for nearly equal vectors, so those are subtracted directly.
        too_close = 1e-6 * asked_norms
        for query in np.flatnonzero(squares.min(axis=1) < too_close):
            close = np.flatnonzero(squares[query] < too_close[query])
            squares[query, close] = squared_norms(stored[close] - asked[query])
        return np.subtract(1, np.sqrt(squares, out=squares), out=squares)

    return score


def by_cosine(queries: pa.Table, rows: pa.Table) -> Scorer:
    stored = unit_rows(to_matrix(rows["embedding"]))
    return (
        lambda askers: unit_rows(to_matrix(queries["vector"].take(askers))) @ stored.T
    )


@dataclass(frozen=True)
class Ranking:
    """How rows are scored and ordered for a query."""

    scorer: Callable[[pa.Table, pa.Table], Scorer] = by_similarity
    ties: tuple[str, ...] = ("section_id",)
    """The columns that order rows of equal rounded score."""
    distinct: bool = False
    """Whether only the best row for each value of the first of `ties` competes."""
    per: tuple[str, ...] = ()
    """At most one column, each of whose values gets a ranking of its own."""


class Picks(NamedTuple):
    """Query `queries[i]` picked row `rows[i]` with the unrounded `scores[i]`."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray

    def select(self, which: np.ndarray) -> "Picks":
        return Picks(self.queries[which], self.rows[which], self.scores[which])

    def placed(self, askers: np.ndarray, members: np.ndarray) -> "Picks":
        """Picks from a matrix of scores, by the positions that its lines and columns stand for."""
        return Picks(askers[self.queries], members[self.rows], self.scores)


class Standings:
    """Each query's best rows of a block so far, and its `bars`: the score that another must reach.

    However many cells a query probes, a task holds only a few times its limit of their rows.
    """

    def __init__(self, limits: np.ndarray, rows: pa.Table, ranking: Ranking) -> None:
        self.order = np.asarray(
            pc.sort_indices(rows, [(tie, "ascending") for tie in ranking.ties])
        )
        self.bars = np.full(len(limits), -np.inf)
        self._limits, self._places = limits, np.argsort(self.order)
        self._picks = [Picks(np.empty(0, int), self.order[:0], np.empty(0))]
        self._room, self._added = int(limits.sum()), 0

    def add(self, picks: Picks) -> None:
        self._picks.append(picks)
        self._added += len(picks.rows)
        if self._added > self._room:
            self.settle()

    def settle(self) -> Picks:
        """Cut the picks to each query's best, and raise the bars of those that have enough."""
        picks = Picks(*map(np.concatenate, zip(*self._picks)))
        keys = self._places[picks.rows], -round_scores(picks.scores), picks.queries
        picks = picks.select(np.lexsort(keys))
        ranks = np.arange(1, len(picks.rows) + 1) - np.searchsorted(
            picks.queries, picks.queries
        )
        last = picks.select(ranks == self._limits[picks.queries])
        self.bars[last.queries] = np.maximum(
            self.bars[last.queries], round_scores(last.scores)
        )
        self._picks, self._added = [
            picks.select(ranks <= self._limits[picks.queries])
        ], 0
        return self._picks[0]


def best_rows(queries: pa.Table, rows: pa.Table, ranking: Ranking) -> Iterator[Picks]:
    """Each query's best rows of the block, as many as its `limit`."""
    limits = queries["limit"].to_numpy()
    owners = _codes(rows[ranking.ties[0]]) if ranking.distinct else None

    def of_each_group() -> Iterator[Picks]:
        for askers, members, scores in _score(queries, rows, ranking):
            best = best_of(
                scores, limits[askers], None if owners is None else owners[members]
            )
            yield best.placed(askers, members)

    if ranking.distinct or ranking.per or "cells" not in queries.schema.names:
        yield from of_each_group()
    else:
        standings = Standings(limits, rows, ranking)
        for picks in of_each_group():
            standings.add(picks)
        yield standings.settle()


def rows_above(queries: pa.Table, rows: pa.Table, ranking: Ranking) -> Iterator[Picks]:
    """All rows of the block whose rounded score exceeds a query's `threshold`."""
    thresholds = queries["threshold"].to_numpy()
    for askers, members, scores in _score(queries, rows, ranking):
        near = shortlist(scores, thresholds[askers])
        above = near.select(
            round_scores(near.scores) > thresholds[askers][near.queries]
        )
        yield Picks(askers[above.queries], members[above.rows], above.scores)


def _score(
    queries: pa.Table, rows: pa.Table, ranking: Ranking
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Positions of queries, positions of rows in the order of ties, and their matrix of scores.

    A row outside a query's folder scores minus infinity.
    """
    folders = (
        queries["folder_path"].to_pylist()
        if "folder_path" in queries.schema.names
        else None
    )
    outside = lru_cache(256)(lambda folder: ~_in_folder(rows["note_path"], folder))
    for group_askers, members in _groups(queries, rows, ranking):
        score = ranking.scorer(queries, rows.take(members))
        for step in steps_for(len(group_askers), len(members)):
            askers = group_askers[step]
            scores = score(askers)
            for line, asker in zip(scores, askers if folders else ()):
                if folders[asker]:
                    line[outside(folders[asker])[members]] = -np.inf
            yield askers, members, scores


def _groups(
    queries: pa.Table, rows: pa.Table, ranking: Ranking
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows that are ranked together, each time with the queries that see them."""
    by_cell = "cells" in queries.schema.names
    grouping = ("cell",) if by_cell else ranking.per
    sort_keys = [(column, "ascending") for column in grouping + ranking.ties]
    order = np.asarray(pc.sort_indices(rows, sort_keys))
    starts = run_starts(rows[grouping[0]].take(order)) if grouping else np.array([0])
    askers = repeat(np.arange(len(queries)))
    if by_cell:
        askers = _probers(
            queries["cells"].combine_chunks(), rows["cell"].take(order[starts])
        )
    return (
        group for group in zip(askers, np.split(order, starts[1:])) if len(group[0])
    )


def _probers(probes: pa.ListArray, cells: pa.ChunkedArray) -> list[np.ndarray]:
    """For each of the distinct `cells`, the positions of the lists in `probes` that name it."""
    places = np.asarray(pc.index_in(probes.flatten(), cells).fill_null(-1))
    order = np.argsort(places, kind="stable")
    starts = np.searchsorted(places[order], np.arange(len(cells)))
    return np.split(np.asarray(probes.value_parent_indices())[order], starts)[1:]


def best_of(
    scores: np.ndarray, limits: np.ndarray, owners: np.ndarray | None = None
) -> Picks:
    """Each line's best columns in order, with ties to the left and at most one for each owner."""
    contenders = scores
    if owners is not None:
        contenders = np.maximum.reduceat(scores, run_starts(pa.array(owners)), axis=1)
    cutoff = min(limits.max(), contenders.shape[1])
    picks = shortlist(scores, np.partition(contenders, -cutoff, axis=1)[:, -cutoff])
    picks = picks.select(np.lexsort((-round_scores(picks.scores), picks.queries)))
    if owners is not None:
        pairs = picks.queries * (int(owners.max()) + 1) + owners[picks.rows]
        picks = picks.select(np.sort(np.unique(pairs, return_index=True)[1]))
    ranks = np.arange(len(picks.queries)) - np.searchsorted(
        picks.queries, picks.queries
    )
    return picks.select(ranks < limits[picks.queries])


def shortlist(scores: np.ndarray, bars: np.ndarray) -> Picks:
    """Everything that may reach its query's bar once it is rounded."""
    lowest = np.maximum(bars - 2 * SCORE_STEP, _LOWEST_SCORE)
    queries, rows = np.divmod(
        np.flatnonzero(scores >= lowest[:, None]), scores.shape[1]
    )
    return Picks(queries, rows, scores[queries, rows])


def _codes(values: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(values.combine_chunks().dictionary_encode().indices)


def _in_folder(paths: pa.ChunkedArray, folder: str) -> np.ndarray:
    """Which paths match the LIKE pattern of `folder` and a trailing '%'."""
    if re.fullmatch(FOLDER_LITERAL, folder):
        return np.asarray(pc.starts_with(paths, folder))
    parts = _LIKE_PART.findall(folder + "%")
    pattern = "".join(
        _WILDCARDS.get(part) or f"\\x{{{ord(part[-1]):x}}}" for part in parts
    )
    return np.asarray(
        pc.match_substring_regex(paths, f"(?s)^{pattern}$".removesuffix(".*$"))
    )
