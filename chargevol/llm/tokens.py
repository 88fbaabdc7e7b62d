"""Token ids of texts by way of tables of distinct words.

Spark splits each text into words at places where the tokenizer always starts
a new piece.  A task then looks at a batch of documents as one Arrow array of
words: the array is dictionary-encoded, each distinct word is encoded once by
the ``tokenizers`` library, and the ids are taken back by position.  Known words
are kept between batches in a table of bounded size.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Marks that never share a piece with a letter before them.
TAIL_MARKS = ".,;:!?*%$&#|)"

# Known words a task keeps, about 200 bytes each; a full table starts anew.
KNOWN_WORDS = 500_000

# Bytes of words looked at together, and what each word takes besides. The more there are, the more of them are equal.
SLICE_BYTES, WORD_BYTES = 12_000_000, 16

# White space in any tokenizer's sense. A single space between two other characters starts a piece.
_SPACE = r"\s\x0b\x1c-\x1f\x85\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def words_with_space(text: str | Column) -> Column:
    """The text cut before each single space, which stays with the word after it.

    The words' concatenation is the text.
    """
    return F.split(text, rf"(?<=[^{_SPACE}])(?= [^{_SPACE}])")


def words_without_space(text: str | Column) -> Column:
    """The text cut at spaces and line feeds, for tokenizers that drop white space."""
    return F.split(text, "[ \n]")


class WordTable:
    """Ids of words, each encoded once while it stays in the table.

    ``definition`` is the JSON text of a ``tokenizers`` file.  Encodes the same
    ids as that library; words of Latin letters go straight to its BPE model, which
    must be a byte-level one.
    """

    def __init__(self, definition: str, room: int = KNOWN_WORDS):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.room = room
        self.known: dict[str, bytes] = {}
        shown = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(" a"))
        self.lead = shown[:-1]
        self.shown = dict(enumerate(byte_characters()))
        normalizer = self.tokenizer.normalizer
        self.lower = normalizer is not None and normalizer.normalize_str("A") == "a"

    def _plain(self, word: str) -> bytes:
        """Ids of Latin letters after at most one space."""
        letters = word[1:] if word[0] == " " else word
        lead = self.lead if letters is not word else ""
        if self.lower:
            letters = letters.lower()
        word = lead + (letters if letters.isascii() else letters.encode().decode("latin-1").translate(self.shown))
        ids = [t.id for t in self.tokenizer.model.tokenize(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, words: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each word."""
        if len(self.known) > self.room:
            self.known = {}
        known, rest, marked = self.known, set(), {}
        for word in words:
            if word in known:
                continue
            core = word.rstrip(TAIL_MARKS)
            letters = core[1:] if core[:1] == " " else core
            if not (letters.isalpha() and (letters.isascii() or max(letters) < "\u0100")):
                rest.add(word)
                continue
            if core not in known:
                known[core] = self._plain(core)
            if len(core) < len(word):
                tail = word[len(core):]
                marked[word] = core, tail
                if tail not in known:
                    rest.add(tail)
        others = list(rest)
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            known[word] = struct.pack(f"<{len(found.ids)}I", *found.ids)
        # Words with marks are put together anew each time; only their parts are kept.
        whole = {word: known[core] + known[tail] for word, (core, tail) in marked.items()}
        return [whole[w] if w in whole else known[w] for w in words]


def ids_by_position(words: pa.ListArray, known: WordTable) -> tuple[np.ndarray, np.ndarray]:
    """All documents' ids in one array, and the places where each document's ids start and end."""
    ends = np.concatenate([[0], np.cumsum(words.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
    coded = words.flatten().dictionary_encode()
    if len(coded) == 0:
        return np.zeros(0, "<u4"), np.zeros(len(words) + 1, "int64")
    pieces = pa.array(known.encode(coded.dictionary.to_pylist()), pa.large_binary())
    taken = pieces.take(coded.indices)
    starts = np.frombuffer(taken.buffers()[1], "int64")[taken.offset:][: len(taken) + 1] // 4
    data = taken.buffers()[2]
    ids = np.frombuffer(data, "<u4", count=int(starts[-1])) if data and starts[-1] else np.zeros(0, "<u4")
    return ids, starts[ends.astype("int64")]


def slices(batches: Iterator[pa.RecordBatch], most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches whose ``words`` take at most ``most`` bytes together, or a single row."""
    for batch in batches:
        words = batch.column("words")
        sizes = pc.binary_length(words.flatten()).to_numpy(zero_copy_only=False).astype("int64") + WORD_BYTES
        rows = np.cumsum(words.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype="int64")
        ends = np.r_[0, np.cumsum(sizes)][rows]
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop
