"""Suffix arrays by induced sorting (SA-IS), with numpy.

Suffixes smaller than the one after them are of type S, the others of type L.
The leftmost S suffixes of each run (LMS) are sorted first, recursively, and the order
of all others follows in two linear sweeps.  A sweep moves over the array in
stretches: it ends a stretch where an entry that it has just placed must be read.
"""

from __future__ import annotations

import numpy as np


def _sweep(order: np.ndarray, text: np.ndarray, wanted: np.ndarray, heads: np.ndarray) -> None:
    """For every suffix in ``order``, place the one before it at the head of its bucket, if ``wanted``."""
    at, stretch, n = 0, 256, len(order)
    while at < n:
        suffixes = order[at : at + stretch]
        source = np.flatnonzero(suffixes > 0)
        before = suffixes[source] - 1
        chosen = wanted[before]
        source, before = source[chosen], before[chosen]
        end = min(at + stretch, n)
        if len(before):
            letters = text[before]
            by_letter = np.argsort(letters, kind="stable")
            grouped = letters[by_letter]
            first = np.flatnonzero(np.concatenate([[True], grouped[1:] != grouped[:-1]]))
            sizes = np.diff(np.append(first, len(grouped)))
            places = np.empty(len(before), "i8")
            places[by_letter] = heads[grouped] + np.arange(len(grouped)) - np.repeat(first, sizes)
            nearest = int(places.min())
            if nearest < end:
                end = nearest
                ready = source < end - at
                before, places, letters = before[ready], places[ready], letters[ready]
                np.add.at(heads, letters, 1)
            else:
                heads[grouped[first]] += sizes
            order[places] = before
        stretch = min(1 << 17, 2 * stretch) if end == at + stretch else max(64, 2 * (end - at))
        at = end


def _induce(text: np.ndarray, is_s: np.ndarray, lms: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Order all suffixes, given the LMS suffixes in order."""
    n = len(text)
    order = np.full(n, -1, "i4")
    letters = text[lms]  # ascending: each bucket's LMS suffixes go to its end
    sizes = np.bincount(letters, minlength=len(starts) - 1)
    order[starts[1:][letters] - (np.cumsum(sizes)[letters] - np.arange(len(lms)))] = lms
    _sweep(order, text, ~is_s, starts[:-1].copy())
    order[is_s[order] & (order >= 0)] = -1
    order[0] = n - 1
    # The same sweep from the other end, where the buckets' ends are their heads.
    _sweep(order[::-1], text, is_s, n - starts[1:])
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The suffixes of ``text`` in order.

    ``text`` holds small non-negative integers and ends with the only 0 in it.
    """
    n = len(text)
    if n == 1:
        return np.zeros(1, "i4")
    starts = np.concatenate([[0], np.cumsum(np.bincount(text))])
    if len(starts) < 1 << 16:
        text = text.astype("u2")  # numpy sorts short integers by radix
    # A suffix in a run of equal letters has the type of the run's last one.
    rises = np.append(text[:-1] < text[1:], True)
    ends = np.flatnonzero(np.append(text[:-1] != text[1:], True))
    is_s = np.repeat(rises[ends], np.diff(np.concatenate([[-1], ends])))
    lms = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1
    # Any order within a bucket is enough to sort the stretches from one LMS position to the next.
    order = _induce(text, is_s, lms[np.argsort(text[lms], kind="stable")], starts)
    number = np.full(n, -1, "i4")
    number[lms] = np.arange(len(lms))
    ranked = order[number[order] >= 0]
    length = np.diff(np.append(lms, n - 1))[number[ranked]]
    fresh = np.append(True, length[1:] != length[:-1])
    same = np.flatnonzero(~fresh)
    step = 0
    while len(same):  # compare neighbours letter by letter, up to the next LMS position
        a, b = ranked[same] + step, ranked[same - 1] + step
        differ = (text[a] != text[b]) | (is_s[a] != is_s[b])
        fresh[same[differ]] = True
        same = same[~differ & (length[same] > step)]
        step += 1
    names = np.empty(len(lms), "i8")
    names[number[ranked]] = np.cumsum(fresh) - 1
    if fresh.all():
        return _induce(text, is_s, ranked, starts)
    return _induce(text, is_s, lms[suffix_array(names)], starts)


def repeats_before(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in ``order``, whether it shares its first ``length`` letters with the one before.

    Common prefixes are taken in text order (permuted), eight letters at a
    time, and no further than ``length``, which is at least 8.  Letters are below 256.
    """
    n = len(text)
    padded = np.zeros(n + 8, "u1")
    padded[:n] = text
    eights = np.zeros(n, "u8")
    for k in range(8):
        eights |= padded[k : k + n].astype("u8") << np.uint64(8 * k)
    previous = np.full(n, -1, "i4")
    previous[order[1:]] = order[:-1]
    left = np.flatnonzero((previous >= 0) & (np.arange(n) + length <= n))
    left = left[previous[left] + length <= n]
    for step in [*range(0, length - 8, 8), length - 8]:
        left = left[eights[left + step] == eights[previous[left] + step]]
    shared = np.zeros(n, bool)
    shared[left] = True
    return shared[order]
