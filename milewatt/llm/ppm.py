"""Prediction by partial matching (PPM): a pretrained byte-level language model with escapes and exclusion.

Each byte is predicted from the longest context seen in training. If it never followed that context, the model applies
an *escape* probability and backs off to the next shorter context, *excluding* the symbols already ruled out. Escape
probabilities use Howard's method D: each distinct symbol in a context is discounted by half a count.

A *gram* packs a symbol and its context into one integer: the symbol in the highest byte, followed by the context from
most to least recent. Dropping the lowest byte therefore moves from a trie node to its parent.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from milewatt.llm import arrays
from milewatt.llm.scoring import CountModel, Terms

# These bytes never occur in valid UTF-8, so they are safe as sentinels.
START, END = b"\xff", b"\xfe"
ORDER = 4


class _TrieLevel(NamedTuple):
    """The trie's nodes and edges at one depth.

    The sorted ``grams`` are the edges and the sorted ``contexts`` are the nodes. Every other array ends with a
    sentinel 0, which is returned by lookups of a missing edge or node.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    symbols: np.ndarray
    excluded_from_parent: np.ndarray


def _extend_trie(
    trie: Sequence[_TrieLevel], gram_counts: pa.Table, order: int
) -> list[_TrieLevel]:
    """Extend a trie to depth ``order`` using the ``term`` and ``count`` of grams with ``order`` bytes of context."""
    trie = list(trie)
    for depth in range(len(trie), order + 1):
        grams, edge_idx = np.unique(
            gram_counts["term"].to_numpy() >> 8 * (order - depth), return_inverse=True
        )
        counts = np.bincount(edge_idx, gram_counts["count"].to_numpy(), len(grams) + 1)
        contexts, node_idx = np.unique(grams % 256**depth, return_inverse=True)
        parent_counts = (
            trie[-1].counts[arrays.find_sorted(trie[-1].grams, grams >> 8)]
            if depth
            else None
        )
        node_stats = [
            np.bincount(node_idx, weights, len(contexts) + 1)
            for weights in (counts[:-1], None, parent_counts)
        ]
        trie.append(_TrieLevel(grams, counts, contexts, *node_stats))
    return trie


def _log_probabilities(trie: Sequence[_TrieLevel], grams: np.ndarray) -> np.ndarray:
    """Compute each gram's log10 probability, backing off from its longest context until its symbol is found."""
    order = len(trie) - 1
    probability = np.ones(len(grams))
    is_unresolved = np.ones(len(grams), bool)
    excluded_counts = excluded_symbols = 0
    for depth, level in reversed(list(enumerate(trie))):
        truncated_grams = grams >> 8 * (order - depth)
        node_idx = arrays.find_sorted(level.contexts, truncated_grams % 256**depth)
        count = level.counts[arrays.find_sorted(level.grams, truncated_grams)]
        total = level.totals[node_idx] - excluded_counts
        num_symbols = level.symbols[node_idx] - excluded_symbols
        # Contexts that are unseen or contain only excluded symbols are skipped without an escape penalty.
        update_mask = is_unresolved & (num_symbols > 0)
        probability[update_mask] *= (
            np.where(count > 0, count - 0.5, num_symbols / 2)[update_mask]
            / total[update_mask]
        )
        is_unresolved &= count == 0
        # A context's symbols are a subset of its parent's, so only the last node's symbols need to be excluded.
        excluded_counts = level.excluded_from_parent[node_idx]
        excluded_symbols = level.symbols[node_idx]
    return np.log10(
        np.where(is_unresolved, probability / (256 - excluded_symbols), probability)
    )


def _extract_ngrams(order: int, texts: pa.Array) -> Terms:
    """Extract one gram per byte and end-of-text marker, after ASCII lowercasing and whitespace normalization."""
    raw_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    padded = [
        START * order + b" ".join(text.lower().split()) + END for text in raw_texts
    ]
    stream = b"".join([*padded, START * 7])
    windows = np.ndarray(len(stream) - 7, "<i8", stream, strides=1)
    is_predicted = np.frombuffer(stream, np.uint8, len(windows), order) != START[0]
    encoded = pa.array(
        windows[is_predicted] & (256 ** (order + 1) - 1)
    ).dictionary_encode()
    offsets = arrays.lengths_to_offsets([len(text) - order for text in padded])
    return Terms(encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), offsets)


class PpmModel(CountModel):
    """A PPM model with up to ``order`` (2 to 5) bytes of context, trained on all input documents.

    Each text is modelled as its ASCII-lowercased words joined by single spaces, followed by an end-of-text marker. Its
    code length in bits is its ``log10_p`` divided by ``-log10(2)``.

    The trie is distributed. Each *branch*, the subtree under a context of ``order - 2`` bytes, is built by the task
    that needs it and has at most 256 ** 3 leaves regardless of corpus size. Only the levels above the branches are
    sent to every task: at most 256 ** (order - 2) counts.
    """

    def __init__(self, docs: DataFrame, order: int = ORDER) -> None:
        if not 2 <= order <= 5:
            raise ValueError("The order must be from 2 to 5")
        super().__init__(docs, partial(_extract_ngrams, order))
        self._order = order
        low_order_counts = self.counts.groupBy(
            shiftright("term", 24).alias("term")
        ).agg(F.sum("count").alias("count"))
        self._top = _extend_trie([], low_order_counts.toArrow(), order - 3)

    def log_probabilities(self, terms: DataFrame) -> DataFrame:
        top_levels, order = self._top, self._order

        def score_branch(queries: pa.Table, gram_counts: pa.Table) -> pa.Table:
            grams = queries["gram"].to_numpy()
            trie = _extend_trie(top_levels, gram_counts, order)
            is_known = arrays.find_sorted(trie[-1].grams, grams) >= 0
            return pa.table(
                {
                    "term": grams,
                    "log10_p": _log_probabilities(trie, grams),
                    "known": is_known,
                }
            )

        branch_key = shiftright("term", 16).bitwiseAND(256 ** (order - 2) - 1)
        query_groups = terms.select(
            branch_key.alias("wanted_branch"), col("term").alias("gram")
        ).groupBy("wanted_branch")
        count_groups = self.counts.withColumn("branch", branch_key).groupBy("branch")
        return query_groups.cogroup(count_groups).applyInArrow(
            score_branch, "term bigint, log10_p double, known boolean"
        )
