"""Simple-8b coding of token ids in 64-bit words.

The top four bits of a word select how many ids share its other sixty.  An id
too wide to share takes a word alone, as an escape.  Ids are coded in
blocks of :data:`BLOCK`; every block starts a new word, so blocks are coded
side by side with numpy and can be decoded from their offsets alone.
"""

from __future__ import annotations

import numpy as np

# Ids in a word and bits of each, by selector; selector 0 is the escape.
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], "i8")
BITS = 60 // COUNTS
BLOCK = 512


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words (``u8``) of a run of ids below 2**60 and the first word of each block."""
    n = len(ids)
    if not n:
        return np.zeros(0, "u8"), np.zeros(0, "u4")
    n_blocks = -(-n // BLOCK)
    # For the search half-size numbers do: what exceeds them takes a word alone, as does the end of a block.
    widest = np.full((n_blocks, BLOCK + int(COUNTS[-1])), 1 << 31, "u4")
    whole = n // BLOCK
    small = np.minimum(ids, 1 << 31).astype("u4", copy=False)
    widest[:whole, :BLOCK] = small[: whole * BLOCK].reshape(whole, BLOCK)
    widest[whole:, : n - whole * BLOCK] = small[whole * BLOCK :]
    # For every place, the most ids that a word starting there can take.
    best, width = np.zeros((n_blocks, BLOCK), "i1"), 1
    for selector, (count, bits) in enumerate(zip(COUNTS[1:].tolist(), BITS[1:].tolist(), strict=True), 1):
        while width < count:
            step = min(width, count - width)
            widest = np.maximum(widest[:, :-step], widest[:, step:])
            width += step
        fits = widest[:, :BLOCK] < (1 << bits)
        if not fits.any():
            break
        best += fits  # what fits a selector fits those before it
    # All blocks advance together, a word at a time.
    best, at = best.ravel(), np.arange(n_blocks) * BLOCK
    ends, places = np.minimum(at + BLOCK, n), []
    while len(at):
        places.append(at)
        at = at + COUNTS[best[at]]
        on = at < ends
        at, ends = at[on], ends[on]
    place = np.sort(np.concatenate(places))
    selector = best[place]
    words, counts, bits = selector.astype("u8") << np.uint64(60), COUNTS[selector], BITS[selector].astype("u8")
    for k in range(int(counts.max())):
        more = np.flatnonzero(k < counts) if k else slice(None)
        words[more] |= ids[place[more] + k].astype("u8") << (bits[more] * np.uint64(k))
    return words, np.searchsorted(place, np.arange(n_blocks) * BLOCK).astype("u4")


def decode_ids(words: np.ndarray) -> np.ndarray:
    """The ids in whole blocks of words, in order."""
    selector = (words >> np.uint64(60)).astype("i8")
    starts = np.cumsum(COUNTS[selector]) - COUNTS[selector]
    out = np.empty(int(COUNTS[selector].sum()), "u8")
    for kind in np.unique(selector):
        chosen, bits = selector == kind, np.uint64(BITS[kind])
        word, start = words[chosen], starts[chosen]
        for k in range(int(COUNTS[kind])):
            out[start + k] = (word >> np.uint64(k) * bits) & np.uint64((1 << int(bits)) - 1)
    return out
