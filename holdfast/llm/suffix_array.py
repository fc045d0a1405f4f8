"""Detection of substrings repeated across pages, using a suffix array over their concatenated tokens."""

from __future__ import annotations

import numpy as np


def build_suffix_array(
    tokens: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) length with the previous one.

    Suffixes are compared on only about the first `max_depth` tokens, so prefix doubling takes log2(max_depth) sorts
    even when whole pages repeat. A longer repeat appears as a chain of overlapping matches.
    """
    num_tokens = len(tokens)
    symbols = np.concatenate(
        [
            np.unique(tokens, return_inverse=True)[1] + 1,
            np.zeros(2 * max_depth, np.intp),
        ]
    )
    ranks, prefix_length = symbols.copy(), 1
    while True:
        sort_keys = (
            ranks[:num_tokens] * (num_tokens + 1)
            + ranks[prefix_length : prefix_length + num_tokens]
        )
        suffixes = np.argsort(sort_keys)
        prefix_length = 2 * prefix_length
        if prefix_length >= max_depth:
            break
        ranks[suffixes] = np.cumsum(np.diff(sort_keys[suffixes], prepend=-1) != 0)

    lcp = np.zeros(num_tokens, np.int32)
    matching = np.arange(1, num_tokens)
    for offset in range(max_depth):
        matching = matching[
            symbols[suffixes[matching] + offset]
            == symbols[suffixes[matching - 1] + offset]
        ]
        lcp[matching] += 1
    return suffixes, lcp


class LongSubstrings:
    """Index of the distinct long substrings in a token stream, each represented by a suffix array interval.

    `lengths` gives the number of tokens needed for the substring at each position to count as long. For each
    distinct substring, `starts` holds the position of one occurrence, and `pages` holds the number of pages that
    contain it, counting only those selected by `page_mask`.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        lengths: np.ndarray,
        page_indices: np.ndarray,
        page_mask: np.ndarray,
    ):
        self._lengths = lengths
        suffixes, lcp = build_suffix_array(tokens, int(lengths.max()))
        is_interval_start = lcp < lengths[suffixes]
        self.starts = suffixes[is_interval_start]
        self._interval = np.empty(len(tokens), np.intp)
        self._interval[suffixes] = np.cumsum(is_interval_start) - 1
        interval_page_keys = np.sort(
            (self._interval * len(page_mask) + page_indices)[page_mask[page_indices]]
        )
        self.pages = np.bincount(
            interval_page_keys[np.diff(interval_page_keys, prepend=-1) != 0]
            // len(page_mask),
            minlength=len(self.starts),
        )

    def starting_at(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask of the distinct substrings that start at any of the selected positions."""
        return np.bincount(self._interval[positions], minlength=len(self.starts)) > 0

    def pages_sharing(self) -> np.ndarray:
        """Return, for each token, the maximum page count of any long substring that covers it (at least 1)."""
        page_counts = self.pages[self._interval]
        max_page_counts = np.maximum(page_counts, 1)
        for offset in range(1, self._lengths.max()):
            np.maximum(
                max_page_counts[offset:],
                (page_counts * (self._lengths > offset))[:-offset],
                out=max_page_counts[offset:],
            )
        return max_page_counts
