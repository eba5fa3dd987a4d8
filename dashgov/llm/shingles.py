"""Hashes of word n-grams for whole columns of texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

# Bytes of text that are worked on at once; a longer text is taken alone.
CHUNK_BYTES = 1 << 20


def mix(x):
    """Spread the bits of 64-bit integers (the finalizer of MurmurHash3)."""
    import numpy as np
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_chunks(column, most: int = CHUNK_BYTES) -> Iterator:
    """Cut an Arrow string column into ranges of rows: ``first row, last row + 1, bytes, ends``.

    ``bytes`` has the UTF-8 texts one after another and ``ends`` where each ends, after a leading 0. Null
    texts are empty.
    """
    import numpy as np
    import pyarrow as pa
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    a = 0
    while a < len(column):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] + most, side="right")) - 1)
        yield a, b, data[ends[a]:ends[b]], ends[a:b + 1] - ends[a]
        a = b


@cache
def powers(n: int):
    """Powers of an odd number and of its inverse, modulo 2^64."""
    import numpy as np
    base = 0x9E3779B97F4A7C15
    inverse = pow(base, -1, 1 << 64)

    def series(x: int):
        factors = np.full(n + 1, x, dtype=np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    return series(base), series(inverse)


@cache
def _letters():
    """A random word per byte; capital ASCII letters have those of small ones."""
    import numpy as np
    table = mix(np.arange(1, 257, dtype=np.uint64))
    table[65:91] = table[97:123]
    return table


def word_hashes(data, ends):
    """Hashes of the words in a chunk of texts, and the number of words of each text.

    Words are split at ASCII white space; capital ASCII letters count as small ones.
    """
    import numpy as np
    n = len(data)
    if not n:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(ends) - 1, dtype=np.int64)
    size = 1 << max(20, (n + 1).bit_length())
    up, down = powers(size)
    inside = (data != 32) & ((data < 9) | (data > 13))
    starts, stops = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    # A text's first and last byte also begin and end a word.
    filled = ends[1:] > ends[:-1]
    first, last = ends[:-1][filled], ends[1:][filled] - 1
    starts[first], stops[last] = inside[first], inside[last]
    starts, stops = np.flatnonzero(starts), np.flatnonzero(stops)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_letters()[data] * up[:n], dtype=np.uint64)])
    return mix((sums[stops + 1] - sums[starts]) * down[starts]), np.diff(np.searchsorted(starts, ends))


def shingles(column, words: int) -> Iterator:
    """Sets of word n-grams: ``first row, last row + 1, elements, sizes`` for ranges of rows.

    ``elements`` has each text's distinct n-gram hashes, sorted, one text after another. A text of fewer
    words has one element of all of them; one without words has none.
    """
    import numpy as np
    for a, b, data, ends in text_chunks(column):
        hashes, counts = word_hashes(data, ends)
        last = np.cumsum(counts)
        sets = []
        if len(hashes) >= words:
            runs = np.zeros(len(hashes) - words + 1, dtype=np.uint64)
            for k in range(words):
                runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k:len(runs) + k]
            runs = mix(runs)
        for start, stop in zip((last - counts).tolist(), last.tolist(), strict=True):
            if stop - start >= words:
                own = np.sort(runs[start:stop - words + 1])
                sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
            elif stop > start:
                # Apart from longer runs by the number of words.
                whole = np.uint64(stop - start)
                for h in hashes[start:stop]:
                    whole = mix(np.array([whole ^ h]))[0]
                sets.append(np.array([whole], dtype=np.uint64))
            else:
                sets.append(hashes[:0])
        yield a, b, np.concatenate(sets), np.array([len(x) for x in sets], dtype=np.int64)
