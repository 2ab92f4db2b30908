"""Find candidate positions where a text shares enough rare words, or an n-gram, with an item.

Both searches operate on the concatenated term IDs of many texts. They may return false positives,
but never miss a position with enough overlap.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from tripledger.llm.batches import places, runs
from tripledger.llm.latent import OOV_TERM_ID, STRIDE_WORDS
from tripledger.llm.words import mix64

# Assume an item's most frequent words always match, up to this share of its required weight.
# This skips most lookups and can only add candidates.
_GRANTED_SHARE = 0.35
_MATCH_BATCH_SIZE = 1 << 16

CandidatePositions = Iterator[tuple[np.ndarray, np.ndarray]]


def _expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.repeat(starts, counts) + places(counts)


class RareWordSearch:
    """Finds strides whose surrounding window matches `min_share` of an item's term `weights`.

    `windows` gives each item's window as word counts before and from the start of a stride.
    """

    def __init__(
        self,
        weights: Sequence[Mapping[int, float]],
        windows: Sequence[tuple],
        min_share: float,
    ) -> None:
        postings, thresholds = [], []
        for item, term_weights in enumerate(weights):
            terms = sorted(term_weights, key=term_weights.get)
            cum_weights = np.cumsum([0, *map(term_weights.get, terms)])
            num_skipped = np.count_nonzero(
                cum_weights[1:-1] < _GRANTED_SHARE * min_share * cum_weights[-1]
            )
            postings += [
                (item, term, term_weights[term]) for term in terms[num_skipped:]
            ]
            thresholds.append(min_share * cum_weights[-1] - cum_weights[num_skipped])
        self._items, self._terms, self._weights = map(np.array, zip(*postings))
        # Allow for floating-point error in the cumulative sums.
        self._needed = np.array(thresholds) - 1e-4
        self._before, self._after = np.array(windows).T

    def places(self, term_ids: np.ndarray, bounds: np.ndarray) -> CandidatePositions:
        """Yield items and their candidate start positions. Text i is `bounds[i]:bounds[i + 1]`."""
        positions = np.flatnonzero(np.isin(term_ids, self._terms, kind="table"))
        positions = positions[np.argsort(term_ids[positions], kind="stable")]
        term_counts = np.bincount(term_ids[positions], minlength=self._terms.max() + 1)
        range_starts = (np.cumsum(term_counts) - term_counts)[self._terms]
        counts = term_counts[self._terms]
        batch_ids = np.cumsum(np.bincount(self._items, counts)) // _MATCH_BATCH_SIZE
        for chunk in runs(batch_ids[self._items]):
            items = np.repeat(self._items[chunk], counts[chunk])
            matches = (
                items * len(term_ids)
                + positions[_expand_ranges(range_starts[chunk], counts[chunk])]
            )
            order = np.argsort(matches, kind="stable")
            weights = np.repeat(self._weights[chunk], counts[chunk])[order]
            yield self._heavy_places(items, matches[order], weights, bounds)

    def _heavy_places(
        self,
        items: np.ndarray,
        matches: np.ndarray,
        weights: np.ndarray,
        bounds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the items and stride starts whose windows meet the item's weight threshold.

        `matches` must be sorted, with each match encoded as `item * num_words + position`.
        """
        num_words = bounds[-1]
        cum_weights = np.append(0, np.cumsum(weights))
        ends = np.searchsorted(matches, matches + (self._before + self._after)[items])
        items, anchors = np.divmod(
            matches[cum_weights[ends] - cum_weights[:-1] >= self._needed[items]],
            num_words,
        )

        # Each anchor may be a window's first match. Score every stride whose window covers it.
        first_strides = np.maximum(
            0, (anchors - self._after[items]) // STRIDE_WORDS + 1
        )
        counts = (
            np.minimum(num_words - 1, anchors + self._before[items]) // STRIDE_WORDS
            + 1
            - first_strides
        )
        candidates = (
            np.repeat(items, counts) * num_words
            + _expand_ranges(first_strides, counts) * STRIDE_WORDS
        )
        items, starts = np.divmod(np.unique(candidates), num_words)
        text_idx = np.searchsorted(bounds, starts, "right") - 1
        low = items * num_words + np.maximum(
            starts - self._before[items], bounds[text_idx]
        )
        high = items * num_words + np.minimum(
            starts + self._after[items], bounds[text_idx + 1]
        )
        scores = (
            cum_weights[np.searchsorted(matches, high)]
            - cum_weights[np.searchsorted(matches, low)]
        )
        meets_threshold = scores >= self._needed[items]
        return items[meets_threshold], starts[meets_threshold]


def _hash_ngrams(
    term_ids: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each n-gram that has no out-of-vocabulary terms."""
    cum_oov_counts = np.append(0, np.cumsum(term_ids == OOV_TERM_ID))
    positions = np.flatnonzero(
        cum_oov_counts[ngram_size:] == cum_oov_counts[:-ngram_size]
    )
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(ngram_size):
        hashes = mix64(hashes + term_ids[positions + offset].astype(np.uint64))
    return positions, hashes


class NgramSearch:
    """Finds strides where an item may start, based on shared n-grams of `ngram_size` words."""

    def __init__(self, items: Sequence[Sequence[int]], ngram_size: int) -> None:
        offsets, hashes = zip(
            *(_hash_ngrams(np.array(terms), ngram_size) for terms in items)
        )
        item_ids = np.repeat(np.arange(len(items)), list(map(len, hashes)))
        order = np.argsort(hashes := np.concatenate(hashes))
        self._keys = hashes[order]
        self._items = item_ids[order]
        self._offsets = np.concatenate(offsets)[order]
        self._length = ngram_size

    def places(self, term_ids: np.ndarray, bounds: np.ndarray) -> CandidatePositions:
        """Yield items and their candidate start positions. Text i is `bounds[i]:bounds[i + 1]`."""
        positions, hashes = _hash_ngrams(term_ids, self._length)
        range_starts = np.searchsorted(self._keys, hashes)
        counts = np.searchsorted(self._keys, hashes, "right") - range_starts
        for chunk in runs(np.cumsum(counts) // _MATCH_BATCH_SIZE):
            match_positions = np.repeat(positions[chunk], counts[chunk])
            ngram_idx = _expand_ranges(range_starts[chunk], counts[chunk])
            text_starts = bounds[np.searchsorted(bounds, match_positions, "right") - 1]
            starts = (
                (match_positions - self._offsets[ngram_idx])
                // STRIDE_WORDS
                * STRIDE_WORDS
            )
            yield self._items[ngram_idx], np.maximum(starts, text_starts)
