"""Token ids of texts by the tokenizers library, with a memory of words.

Byte-pair encoding is slow and never joins two words, so each distinct word is encoded once and its ids
are reused. The result equals that of encoding the whole text.
"""

from __future__ import annotations

import os
import re
from functools import cache
from string import punctuation
from unicodedata import is_normalized

# Words that one Python worker remembers by default: at most two generations of this many, about 200 bytes each.
CACHED_WORDS = 600_000
# Words that the library gets as one text, which is faster than one by one.
JOINED_WORDS = 100

# The last blank or line break before a non-blank always begins a new piece, and so does a line break after a non-blank.
_BEFORE_WORD = re.compile(r" (?=\S)|(?=\n\S)|(?<=\S)(?=\n)")
_BLANK_RUN = re.compile(r"\s\s")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, given as bytes.

    Strings of special tokens inside a text are ordinary text. In a vocabulary, a blank is either part of the
    word after it, or all white space only separates words.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS) -> None:
        import numpy as np
        self._most = cached_words
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._blank_counts = self._ids([" a"])[0] != self._ids(["a"])[0]
        self._ignores_case = self._ids(["A"]) == self._ids(["a"])
        # Tokens that begin a word with its blank or line break, or that end a word where white space is dropped.
        suffix = self._tokenizer.model.end_of_word_suffix
        vocabulary = self._tokenizer.get_vocab()
        self._at_border = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._at_border[[i for t, i in vocabulary.items() if (
            t[0] in "\u0120\u010a" if self._blank_counts else suffix and t.endswith(suffix))]] = True
        self._young: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        import numpy as np
        done = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in done]

    def _plain(self, word: str) -> str:
        """A word with the same ids that is more often met: in lower case, if the vocabulary ignores case."""
        if not self._ignores_case or word.islower():
            return word
        low = word.lower()
        # Lower case of a capital sigma depends on its neighbours, and composed letters could come apart.
        same = "\u03a3" not in word and is_normalized("NFC", word) and is_normalized("NFC", low)
        return low if same else word

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``; those of letters only are encoded many at a time."""
        import numpy as np
        first = int(self._blank_counts)  # words have their blank or line break before them
        joined, alone = [], []
        for w in words:
            (joined if w[first:].isalpha() and (not first or w[0] in " \n") else alone).append(w)
        groups = [joined[i:i + JOINED_WORDS] for i in range(0, len(joined), JOINED_WORDS)]
        for i in range(0, len(groups), 200):
            part = groups[i:i + 200]
            for group, ids in zip(part, self._ids([("" if first else " ").join(g) for g in part]), strict=True):
                borders = np.flatnonzero(self._at_border[np.frombuffer(ids, dtype="<u4")])
                if len(borders) == len(group):
                    places = [*(4 * borders).tolist(), len(ids)] if first else [0, *(4 * borders + 4).tolist()]
                    self._young.update((w, ids[a:b]) for w, a, b in zip(group, places, places[1:], strict=False))
                else:  # the library takes some letter for a mark
                    alone += group
        for i in range(0, len(alone), 20_000):
            self._young.update(zip(alone[i:i + 20_000], self._ids(alone[i:i + 20_000]), strict=True))

    def _lookup(self, words) -> list[bytes]:
        """The ids of each of ``words``, an Arrow array, from memory where possible."""
        import pyarrow.compute as pc
        if len(self._young) > self._most:
            self._old, self._young = self._young, {}
        young, old = self._young, self._old
        # Marks after a letter are a piece of their own, so "word," follows from "word" and ",".
        stems = pc.utf8_rtrim(words, punctuation)
        stems = pc.if_else(pc.utf8_is_alpha(pc.utf8_slice_codeunits(stems, -1)), stems, words)
        n_marks = pc.subtract(pc.binary_length(words), pc.binary_length(stems)).to_numpy()
        if self._ignores_case:
            stems = pc.if_else(pc.string_is_ascii(stems), pc.ascii_lower(stems), stems)
        stems = stems.dictionary_encode()
        keys = stems.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self._blank_counts:
            keys = [k if k[:1] == "\n" else " " + k for k in keys]
        else:
            keys = [k if k.isascii() else self._plain(k) for k in keys]
        marked = n_marks.nonzero()[0]
        marks = [w[-n:] for w, n in zip(words.take(marked).to_numpy(zero_copy_only=False).tolist(), n_marks[marked].tolist(), strict=True)]
        new = []
        for key in {*keys, *marks}:
            if key not in young:
                if key in old:
                    young[key] = old[key]
                else:
                    new.append(key)
        self._learn(new)
        ids = [young[k] for k in keys]
        found = [ids[i] for i in stems.indices.to_numpy().tolist()]
        for i, mark in zip(marked.tolist(), marks, strict=True):
            found[i] += young[mark]
        return found

    def _encode(self, split) -> list[bytes]:
        """The ids of texts that are given as an Arrow array of lists of words, none of which is empty."""
        import numpy as np
        words, ends = split.flatten().dictionary_encode(), split.offsets.to_numpy()
        place, known = words.indices.to_numpy(), self._lookup(words.dictionary)
        if self._blank_counts:
            # The first word of a text has no blank before it.
            place = place.copy()
            firsts = words.dictionary.take(words.indices.take(split.offsets[:-1])).to_pylist()
            place[ends[:-1]] = np.arange(len(known), len(known) + len(firsts))
            known += self._ids(firsts)
        sizes = np.fromiter(map(len, known), dtype=np.int64, count=len(known)) // 4
        n = sizes[place]
        stops = np.concatenate([[0], np.cumsum(n)])
        sources = np.repeat((np.cumsum(sizes) - sizes)[place] - stops[:-1], n)
        sources += np.arange(stops[-1])
        ids = np.frombuffer(b"".join(known), dtype="<u4")[sources].tobytes()
        bounds = (4 * stops[ends]).tolist()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        import pyarrow as pa
        import pyarrow.compute as pc
        if not texts:
            return []
        # A line break stays with the word after it, which has no blank then. Longer white space needs a closer look.
        odd = {i: _BEFORE_WORD.split(t) for i, t in enumerate(texts) if self._blank_counts and _BLANK_RUN.search(t)}
        line_break = " \n" if self._blank_counts else " "
        plain = ["" if i in odd else t.replace("\n", line_break) for i, t in enumerate(texts)]
        done = self._encode(pc.split_pattern(pa.array(plain, pa.large_string()), " "))
        if odd:
            for i, ids in zip(odd, self._encode(pa.array(odd.values(), pa.large_list(pa.large_string()))), strict=True):
                done[i] = ids
        return done


@cache
def encoder(path: str, cached_words: int = CACHED_WORDS) -> WordEncoder:
    """The encoder of a vocabulary file; one per Python worker, which keeps it for later tasks."""
    return WordEncoder(path, cached_words)


def chunks_of_texts(texts: list[str | None], most: int = 4_000_000):
    """Ranges of rows whose texts have at most ``most`` characters together, or a single row."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        n = len(t or "")
        if i > start and size + n > most:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)
