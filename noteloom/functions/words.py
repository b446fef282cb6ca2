"""Tokenizes batches of text with Arrow, so Python processes each distinct word only once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TERM_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
_BATCH_BYTES = 16 << 20


class Occurrences(NamedTuple):
    """Dictionary-encoded tokens in input order: text `rows[i]` contains `distinct[ids[i]]`."""

    rows: np.ndarray
    ids: np.ndarray
    distinct: pa.StringArray

    def count(self, vocabulary: pa.Array | None = None) -> tuple[np.ndarray, ...]:
        """Return arrays of vocabulary indices, row indices and counts, sorted by the first two."""
        term_ids = self.ids.astype(np.int64)
        if vocabulary is not None:
            vocab_indices = pc.index_in(self.distinct, vocabulary).fill_null(-1)
            term_ids = np.asarray(vocab_indices, np.int64)[term_ids]
        num_rows = self.rows.max(initial=0) + 1
        pairs, counts = np.unique(
            (term_ids * num_rows + self.rows)[term_ids >= 0], return_counts=True
        )
        return *np.divmod(pairs, num_rows), counts


def split_batch(
    texts: pa.StringArray, target_bytes: int = _BATCH_BYTES
) -> list[pa.StringArray]:
    """Split a large batch into smaller ones, as tokenizing needs several times its memory."""
    step = max(1, len(texts) * target_bytes // max(texts.nbytes, 1))
    return [texts[start : start + step] for start in range(0, len(texts), step)]


def _to_occurrences(token_lists: pa.ListArray) -> Occurrences:
    tokens = token_lists.flatten()
    non_empty = pc.not_equal(tokens, "")
    encoded = tokens.filter(non_empty).dictionary_encode()
    rows = np.asarray(token_lists.value_parent_indices().filter(non_empty))
    return Occurrences(rows, np.asarray(encoded.indices), encoded.dictionary)


def split_words(texts: pa.StringArray) -> Occurrences:
    """Split texts on whitespace into lowercase words. Case variants keep separate IDs."""
    words = _to_occurrences(pc.utf8_split_whitespace(texts))
    # Arrow's lowercasing doesn't support context-sensitive or multi-character mappings.
    lowered = map(str.lower, np.asarray(words.distinct))
    return words._replace(distinct=pa.array(list(lowered), pa.string()))


def split_terms(texts: pa.StringArray) -> Occurrences:
    """Split texts into lowercase terms made up of Unicode letters, marks and numbers."""
    words = split_words(texts)
    word_terms = _to_occurrences(
        pc.split_pattern_regex(words.distinct, _TERM_SEPARATOR_PATTERN)
    )
    offsets = np.searchsorted(word_terms.rows, np.arange(len(words.distinct) + 1))
    terms = pa.ListArray.from_arrays(offsets, word_terms.ids).take(words.ids)
    rows = words.rows[np.asarray(terms.value_parent_indices())]
    return Occurrences(rows, np.asarray(terms.flatten()), word_terms.distinct)
