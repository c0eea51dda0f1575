"""Byte-pair token ids of many texts at once.

Texts are split into pre-tokens (a word with the space before it, a run of
digits, punctuation or white space) by array operations over all characters
of a batch. Pre-tokens recur, so their ids come from a table addressed by a
64-bit hash; only those not met before go through the merges.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import SparkSession

#: The split pattern of byte-level vocabularies.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
          0x205F, 0x3000]
LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
BATCH_CHARS = 1 << 18
SLOT_BITS = 20


def character_classes() -> np.ndarray:
    """Class of every code point."""
    classes = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER)
                        for c in range(0x110000)], dtype=np.uint8)
    classes[SPACES] = SPACE
    return classes


def byte_of_character() -> dict[str, int]:
    """The printable stand-in of each byte in a byte-level vocabulary file:
    visible Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(c): b for c, b in [*zip(visible, visible), *zip(range(256, 512), hidden)]}


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def tokenizer_on_executors(spark: SparkSession, path: str) -> Callable[[], BatchTokenizer]:
    """A function for tasks that returns the tokenizer of the vocabulary file
    at ``path``. Only the driver opens the file; its content is broadcast, and
    a worker process builds one tokenizer for all its tasks."""
    content = spark.sparkContext.broadcast(read_vocabulary(path))
    return lambda: _built(content.value)


@lru_cache(maxsize=1)
def _built(vocabulary: str) -> BatchTokenizer:
    return BatchTokenizer(vocabulary)


class BatchTokenizer:
    """Ids of a byte-level vocabulary, given as the content of its file. No
    special tokens are added; those that a text spells out become their ids."""

    def __init__(self, vocabulary: str):
        content = json.loads(vocabulary)
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        as_byte = byte_of_character()
        ranks = {bytes(as_byte[c] for c in token): i
                 for token, i in content["model"]["vocab"].items() if token not in self.special}
        self.merges = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks,
                                        special_tokens=self.special)
        self.classes = character_classes()
        powers = np.full(BATCH_CHARS, 0x9E3779B97F4A7C15, dtype=np.uint64)
        powers[0] = 1
        self.powers = np.multiply.accumulate(powers)
        inverse = np.full(BATCH_CHARS, pow(0x9E3779B97F4A7C15, -1, 1 << 64), dtype=np.uint64)
        inverse[0] = 1
        self.inverse = np.multiply.accumulate(inverse)
        self.forget()

    def forget(self) -> None:
        """Empty the table of known pre-tokens."""
        self.known = np.zeros(1 << SLOT_BITS, dtype=np.uint64)
        self.offset = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        self.count = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.used = 0

    def special_spans(self, joined: str, ends: np.ndarray) -> list[tuple[int, int]]:
        """Where special tokens are spelled out within one of the texts that end at ``ends``."""
        spans = []
        for token in self.special:
            at = joined.find(token)
            while at >= 0:
                stop = at + len(token)
                whole = ends[np.searchsorted(ends, at, side="right")] >= stop
                if whole:
                    spans.append((at, stop))
                at = joined.find(token, stop if whole else at + 1)
        return spans

    def starts(self, chars: np.ndarray, first: np.ndarray,
               spans: list[tuple[int, int]] = ()) -> np.ndarray:
        """Where the pre-tokens of ``chars`` begin; texts begin at ``first``.
        Each of ``spans`` is one pre-token that parts what stands around it."""
        if spans:
            first = np.concatenate([first, *spans])
        kind = self.classes[chars]
        n = len(chars)
        begin = np.empty(n + 1, dtype=bool)
        begin[0] = begin[n] = True
        begin[1:n] = kind[1:] != kind[:-1]
        text_start = np.zeros(n + 1, dtype=bool)
        text_start[first] = text_start[n] = True
        begin |= text_start
        # The last white space before a text goes on is a pre-token of its own,
        # or the first character of the next one if it is a space.
        before = np.flatnonzero((kind[:-1] == SPACE) & begin[1:n] & ~text_start[1:n])
        begin[before] = True
        joined = before[chars[before] == 32]
        begin[joined + 1] = False
        # An apostrophe with the ending of an English contraction.
        mark = np.flatnonzero((chars[:-1] == 39) & begin[:n - 1] & begin[1:n] & ~text_start[1:n]
                              & (kind[1:] == LETTER))
        if len(mark):
            after = chars[mark + 1]
            last = mark + 2 < n
            second = np.where(last & ~text_start[np.minimum(mark + 2, n)],
                              chars[np.minimum(mark + 2, n - 1)], 0)
            one = np.isin(after, [ord(c) for c in "stmd"])
            two = (((after == ord("r")) | (after == ord("v"))) & (second == ord("e"))
                   | (after == ord("l")) & (second == ord("l")))
            begin[mark[one | two] + 1] = False
            begin[mark[one] + 2] = True
            begin[mark[two] + 3] = True
        for start, stop in spans:
            begin[start + 1:stop] = False
        return np.flatnonzero(begin)

    def pretokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of all pre-tokens of ``texts`` in order: the length in characters,
        and the place and number of its ids in ``self.ids``; last, the number
        of pre-tokens of every text. Texts hold ``BATCH_CHARS`` characters
        together at most, or are split by ``encode``."""
        joined = "".join(texts)
        chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        ends = np.cumsum([len(t) for t in texts])
        if not len(chars):
            none = np.zeros(0, dtype=np.int64)
            return none, none, none, np.zeros(len(texts), dtype=np.int64)
        bounds = self.starts(chars, np.minimum(np.concatenate([[0], ends[:-1]]), len(chars)),
                             self.special_spans(joined, ends))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
            (chars + np.uint32(1)).astype(np.uint64) * self.powers[:len(chars)], dtype=np.uint64)])
        begin, end = bounds[:-1], bounds[1:]
        keys = (sums[end] - sums[begin]) * self.inverse[begin]
        keys ^= keys >> np.uint64(31)
        keys *= np.uint64(0xBF58476D1CE4E5B9)
        keys |= np.uint64(1)
        slots = (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        if self.used > 1 << 25:
            self.forget()
        offset, count = self.offset[slots], self.count[slots]
        missed = np.flatnonzero(self.known[slots] != keys)
        if len(missed):
            new, where, which = np.unique(keys[missed], return_index=True, return_inverse=True)
            pieces = [self.encode_piece(joined[begin[i]:end[i]]) for i in missed[where]]
            sizes = np.array([len(p) for p in pieces])
            places = self.used + np.cumsum(sizes) - sizes
            flat = np.array([t for p in pieces for t in p], dtype=np.uint32)
            if self.used + len(flat) > len(self.ids):
                grown = np.zeros(2 * (self.used + len(flat)), dtype=np.uint32)
                grown[:self.used] = self.ids[:self.used]
                self.ids = grown
            self.ids[self.used:self.used + len(flat)] = flat
            self.used += len(flat)
            offset[missed], count[missed] = places[which], sizes[which]
            at = (new >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            self.known[at], self.offset[at], self.count[at] = new, places, sizes
        per_text = np.diff(np.searchsorted(begin, np.concatenate([[0], ends])))
        return end - begin, offset, count, per_text

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one pre-token."""
        if piece in self.special:
            return [self.special[piece]]
        return self.merges._encode_single_piece(piece)

    def encode_text(self, text: str) -> list[int]:
        """Ids of one text, without the table of known pre-tokens."""
        return self.merges.encode(text, allowed_special="all")

    def flat_ids(self, offset: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The ids at the given places, one after another."""
        before = np.cumsum(count) - count
        return self.ids[np.repeat(offset - before, count) + np.arange(count.sum())]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of every text."""
        found: list[np.ndarray] = []
        for group in grouped(texts):
            if len(group) == 1 and len(group[0]) > BATCH_CHARS:
                found.append(np.array(self.encode_text(group[0]), dtype=np.uint32))
                continue
            _, offset, count, per_text = self.pretokens(group)
            ids = self.flat_ids(offset, count)
            total = np.concatenate([[0], np.cumsum(count)])[np.cumsum(per_text)]
            found += np.split(ids, total[:-1])
        return found


def grouped(texts: list[str]) -> list[list[str]]:
    """Neighbouring texts in groups of up to ``BATCH_CHARS`` characters; a
    longer text is a group of its own."""
    groups, size = [[]], 0
    for text in texts:
        if groups[-1] and size + len(text) > BATCH_CHARS:
            groups.append([])
            size = 0
        groups[-1].append(text)
        size += len(text)
    return groups if groups[0] else []
