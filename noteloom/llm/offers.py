"""Packs NN-Descent candidates into one row per node and batch, and merges them into neighbour lists.

A row's `entries` hold confirmed or possible links as structs that Spark can read. Its `hints` hold
pairs below the threshold. These only guide the search and make up most of the candidates, so they
are serialised as packed bytes.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from noteloom.llm.batches import byte_view

_ENTRIES_DDL = "array<struct<cosine: double, other: long, fresh: boolean>>"
CANDIDATES_SCHEMA = f"node long, entries {_ENTRIES_DDL}, hints binary"
NEIGHBOUR_LISTS_SCHEMA = f"node long, neighbours {_ENTRIES_DDL}, links long, new long"

_HINT_DTYPE = np.dtype([("cosine", "<f8"), ("other", "<i8")])


class CandidatePairs(NamedTuple):
    """Pairs of a `node` and a candidate neighbour `other`. An unresolved cosine is NaN."""

    node: np.ndarray
    cosine: np.ndarray
    other: np.ndarray
    fresh: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable[Self]) -> Self:
        empty_columns = [
            np.zeros(0, dtype) for dtype in (np.int64, np.float64, np.int64, bool)
        ]
        return cls(*map(np.concatenate, zip(empty_columns, *parts)))

    def select(self, indexer: np.ndarray) -> Self:
        return CandidatePairs(*(column[indexer] for column in self))

    def ranked(self) -> Self:
        """Deduplicate the pairs and sort them by node, then by descending cosine.

        A pair is fresh only if all of its duplicates are.
        """
        if not len(self.node):
            return self
        pairs = self.select(np.lexsort((-self.other, self.node)))
        starts = np.flatnonzero(np.r_[True, np.diff(pairs.node) | np.diff(pairs.other)])
        pairs = pairs.select(starts)._replace(
            cosine=np.fmax.reduceat(pairs.cosine, starts),
            fresh=np.logical_and.reduceat(pairs.fresh, starts),
        )
        return pairs.select(np.lexsort((-pairs.cosine, pairs.node)))

    def first(self, count: int) -> Self:
        """Return the first `count` pairs per node. The pairs must be sorted by node."""
        ranks = np.arange(len(self.node)) - np.searchsorted(self.node, self.node)
        return self.select(ranks < count)

    def offsets(self, nodes: np.ndarray) -> np.ndarray:
        return np.append(np.searchsorted(self.node, nodes), len(self.node)).astype(
            np.int32
        )

    def listed(self, nodes: np.ndarray) -> pa.ListArray:
        columns = (
            pa.array(self.cosine, mask=np.isnan(self.cosine)),
            self.other,
            self.fresh,
        )
        entries = pa.StructArray.from_arrays(columns, self._fields[1:])
        return pa.ListArray.from_arrays(self.offsets(nodes), entries)


def pack_candidates(
    pairs: CandidatePairs, threshold: float, most: int
) -> pa.RecordBatch:
    """Pack the pairs into `CANDIDATES_SCHEMA` rows.

    Keeps all links, all unresolved pairs and the top `most` hints per node.
    """
    pairs = pairs.ranked()
    nodes = np.unique(pairs.node)
    is_hint = pairs.cosine < threshold
    hints = pairs.select(is_hint).first(most)
    packed = np.rec.fromarrays([hints.cosine, hints.other], _HINT_DTYPE).tobytes()
    buffers = [
        None,
        *map(pa.py_buffer, (hints.offsets(nodes) * _HINT_DTYPE.itemsize, packed)),
    ]
    return pa.record_batch(
        {
            "node": nodes,
            "entries": pairs.select(~is_hint).listed(nodes),
            "hints": pa.Array.from_buffers(pa.binary(), len(nodes), buffers),
        }
    )


def merge_offers(
    batches: Iterable[pa.RecordBatch], threshold: float, most: int
) -> Iterator[pa.RecordBatch]:
    """Merge resolved candidates into a list of the top `most` neighbours per node.

    The input must match `CANDIDATES_SCHEMA` and be sorted by node. The output matches
    `NEIGHBOUR_LISTS_SCHEMA`: `links` counts the neighbours at or above the threshold, and `new`
    counts the fresh links. Only a node's current top neighbours are carried between batches, so
    memory use is bounded however many candidates it has.
    """
    pending = CandidatePairs.joined([])
    for batch in filter(len, batches):
        top_k = (
            CandidatePairs.joined([pending, *_unpack_candidates(batch)])
            .ranked()
            .first(most)
        )
        is_last_node = top_k.node == batch["node"][-1].as_py()
        pending = top_k.select(is_last_node)
        yield _to_neighbour_lists(top_k.select(~is_last_node), threshold)
    yield _to_neighbour_lists(pending, threshold)


def _unpack_candidates(batch: pa.RecordBatch) -> Iterator[CandidatePairs]:
    nodes = np.asarray(batch["node"])
    entries = batch["entries"]
    pair_nodes = np.repeat(nodes, entries.value_lengths())
    yield CandidatePairs(pair_nodes, *map(np.asarray, entries.flatten().flatten()))
    packed, offsets = byte_view(batch["hints"].fill_null(b""))
    hints = packed.view(_HINT_DTYPE)
    pair_nodes = np.repeat(nodes, np.diff(offsets) // _HINT_DTYPE.itemsize)
    yield CandidatePairs(
        pair_nodes, hints["cosine"], hints["other"], np.ones(len(hints), bool)
    )


def _to_neighbour_lists(pairs: CandidatePairs, threshold: float) -> pa.RecordBatch:
    nodes = np.unique(pairs.node)
    is_link = pairs.cosine >= threshold
    links, new = (
        np.diff(pairs.select(mask).offsets(nodes)).astype(np.int64)
        for mask in (is_link, is_link & pairs.fresh)
    )
    neighbours = pairs.listed(nodes)
    return pa.record_batch(
        {"node": nodes, "neighbours": neighbours, "links": links, "new": new}
    )
