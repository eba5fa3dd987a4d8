"""Suffix arrays by induced sorting, a bucket at a time in numpy."""

from __future__ import annotations


def _types(t):
    """Whether each suffix is smaller than the next one (the last, a sentinel, is)."""
    import numpy as np
    rises = np.append(t[:-1] < t[1:], True)
    differs = np.append(t[:-1] != t[1:], True)
    # Within a run of one symbol, what follows the run decides.
    ends = np.flatnonzero(differs)
    return rises[ends[np.searchsorted(ends, np.arange(len(t)))]]


def _induce(t, small, first, ends, lms):
    """Sort all suffixes from the leftmost-smaller ones, given in order."""
    import numpy as np
    order = np.full(len(t), -1, dtype=np.int64)
    heads, tails = first.copy(), ends.copy()

    def put(at, where, back):
        """Append ``at``, in order, to the fronts (or backs) of their symbols' buckets."""
        symbols = t[at]
        by_symbol = np.argsort(symbols, kind="stable")
        grouped = symbols[by_symbol]
        starts = np.flatnonzero(np.append(True, grouped[1:] != grouped[:-1]))
        n = np.diff(np.append(starts, len(at)))
        place = np.arange(len(at)) - np.repeat(starts, n)
        order[where[grouped] - 1 - place if back else where[grouped] + place] = at[by_symbol]
        where[grouped[starts]] += -n if back else n

    if len(lms):
        put(lms[::-1], tails, True)
    own = tails  # where each bucket's leftmost-smaller suffixes begin
    for c in range(len(first)):
        done = first[c]
        while done < heads[c]:
            now, done = order[done:heads[c]], heads[c]
            before = now[now > 0] - 1
            before = before[~small[before]]
            if len(before):
                put(before, heads, False)
        before = order[own[c]:ends[c]]
        before = before[before > 0] - 1
        before = before[~small[before]]
        if len(before):
            put(before, heads, False)
    tails = ends.copy()
    for c in range(len(first) - 1, -1, -1):
        done = ends[c]
        while done > tails[c]:
            now, done = order[tails[c]:done][::-1], tails[c]
            before = now[now > 0] - 1
            before = before[small[before]]
            if len(before):
                put(before, tails, True)
        before = order[first[c]:heads[c]][::-1]
        before = before[before > 0] - 1
        before = before[small[before]]
        if len(before):
            put(before, tails, True)
    if len(t):
        order[0] = len(t) - 1
    return order


def suffix_array(t, symbols: int):
    """Starts of the suffixes of ``t`` in order.

    ``t`` holds integers under ``symbols`` and ends with a 0 that occurs nowhere else.
    """
    import numpy as np
    small = _types(t)
    sizes = np.bincount(t, minlength=symbols)
    ends = np.cumsum(sizes)
    first = ends - sizes
    lms = np.flatnonzero(small & np.append(False, ~small[:-1]))
    if len(lms) > 1:
        order = _induce(t, small, first, ends, lms)
        is_lms = np.zeros(len(t), dtype=bool)
        is_lms[lms] = True
        by_part = order[is_lms[order]]
        # Name each part between two leftmost-smaller suffixes by its rank; equal parts have one name.
        until = np.empty(len(t), dtype=np.int64)
        until[lms] = np.append(lms[1:], len(t) - 1)
        length = until[by_part] - by_part + 1
        same = np.append(False, length[1:] == length[:-1])
        for k in range(int(length.max())):
            pairs = np.flatnonzero(same & (length > k))
            if not len(pairs):
                break
            same[pairs] = t[by_part[pairs] + k] == t[by_part[pairs - 1] + k]
        names = np.empty(len(t), dtype=np.int64)
        names[by_part] = np.cumsum(~same) - 1
        rank, step = names[lms], 1
        # Order the string of names by doubling: ever more names count until all ranks differ.
        while rank.max() + 1 < len(rank):
            later = np.append(rank[step:], np.full(min(step, len(rank)), -1))[:len(rank)]
            by_pair = np.lexsort((later, rank))
            changed = (np.diff(rank[by_pair]) != 0) | (np.diff(later[by_pair]) != 0)
            rank[by_pair] = np.append(0, np.cumsum(changed))
            step *= 2
        lms = lms[np.argsort(rank)]
    return _induce(t, small, first, ends, lms)


def permuted_common_prefixes(data, order, most: int):
    """For each suffix in ``order``, at its own start: the bytes it shares with the one before it, up to ``most``.

    ``data`` needs ``most + 8`` bytes after the last suffix's start.
    """
    import numpy as np
    shared = np.zeros(len(data), dtype=np.int64)
    words = np.ndarray((len(data) - 7,), dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    at, before = order[1:], order[:-1]
    for k in range(0, most, 8):
        differ = words[at + k] ^ words[before + k]
        if most - k < 8:
            differ &= np.uint64((1 << 8 * (most - k)) - 1)
        full = differ == 0
        if not full.all():
            low = differ[~full]
            low &= ~low + np.uint64(1)  # the lowest bit that differs
            shared[at[~full]] = k + np.bitwise_count(low - np.uint64(1)) // 8
        at, before = at[full], before[full]
    shared[at] = most
    return shared
