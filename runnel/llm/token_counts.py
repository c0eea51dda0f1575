"""Token counts that follow edits without encoding a document anew.

A document's text is cut into leaves at places where no token can reach across
whatever stands around: between a character that is no white space and a space
with a letter behind it. A binary tree over the leaves holds sums of characters
and tokens. An edit finds its leaves through the character sums, encodes those
again (with a neighbour if it touches the characters that made the cut safe),
and updates the sums above them.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from runnel.llm.batches import utf8
from runnel.llm.tokens import grouped, tokenizer_on_executors

LEAF_CHARS = 512
SAFE_CUT = re.compile(r"(?<=\S)(?= [^\W\d_])")


class CountTree:
    """Sums over the leaves of one text; ``nodes[1]`` is the root and leaf i is
    node ``width + i``. A node holds (characters, tokens)."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.width = 1 << max(0, len(chars) - 1).bit_length()
        self.leaves = len(chars)
        self.nodes = [(0, 0)] * (2 * self.width)
        self.nodes[self.width:self.width + len(chars)] = list(zip(chars, tokens))
        for i in range(self.width - 1, 0, -1):
            self.add_up(i)

    def add_up(self, i: int) -> None:
        (a, b), (c, d) = self.nodes[2 * i], self.nodes[2 * i + 1]
        self.nodes[i] = (a + c, b + d)

    @property
    def tokens(self) -> int:
        return self.nodes[1][1]

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts; the last
        leaf with text for the end of the text."""
        i, start = 1, 0
        position = min(position, self.nodes[1][0] - 1)
        while i < self.width:
            i *= 2
            if position >= start + self.nodes[i][0]:
                start += self.nodes[i][0]
                i += 1
        return i - self.width, start

    def set(self, leaf: int, chars: int, tokens: int) -> None:
        i = leaf + self.width
        self.nodes[i] = (chars, tokens)
        while i > 1:
            i //= 2
            self.add_up(i)

    def edit(self, text: str, start: int, end: int, new: str, count) -> tuple[str, int]:
        """Replace ``text[start:end]``; the new text and how many characters
        were encoded. ``count`` gives the number of tokens of a string."""
        if self.nodes[1][0] == 0:
            self.set(0, len(new), count(new))
            return new, len(new)
        # The cut before a leaf rests on its first two characters and the one before it.
        first, begin = self.find(max(0, start - 2))
        last, last_begin = self.find(end + 1)
        stop = last_begin + self.nodes[last + self.width][0]
        region = text[begin:start] + new + text[end:stop]
        for leaf in range(first + 1, last + 1):
            self.set(leaf, 0, 0)
        self.set(first, len(region), count(region))
        return text[:start] + new + text[end:], len(region)


def leaves_of(text: str) -> list[str]:
    """``text`` cut at the first safe place after every ``LEAF_CHARS`` characters."""
    parts, at = [], 0
    while len(text) - at > LEAF_CHARS:
        cut = SAFE_CUT.search(text, at + LEAF_CHARS)
        if not cut:
            break
        parts.append(text[at:cut.start()])
        at = cut.start()
    return [*parts, text[at:]]


def count_tokens(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text"
                 ) -> DataFrame:
    """``key``, ``n_tokens`` and the leaves (``leaf_chars``, ``leaf_tokens``) of
    every text, to be stored beside it. A null text counts as empty."""
    kind = docs.schema[key].dataType.simpleString()
    load = tokenizer_on_executors(docs.sparkSession, tokenizer_path)

    def build(batches):
        tokenizer = load()
        for batch in batches:
            parts = [leaves_of(t.decode("utf-8", "replace")) for t in utf8(batch.column(1))]
            counts = [len(ids) for group in grouped([p for ps in parts for p in ps])
                      for ids in tokenizer.encode(group)]
            ends = np.cumsum([len(ps) for ps in parts])
            per_text = [c.tolist() for c in np.split(np.array(counts, dtype=np.int64), ends[:-1])
                        ] if parts else []
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([sum(c) for c in per_text], pa.int64()),
                 pa.array([[len(p) for p in ps] for ps in parts], pa.list_(pa.int32())),
                 pa.array(per_text, pa.list_(pa.int32()))],
                names=[key, "n_tokens", "leaf_chars", "leaf_tokens"])

    return docs.select(key, text).mapInArrow(
        build, f"`{key}` {kind}, n_tokens long, leaf_chars array<int>, leaf_tokens array<int>")


def recount_tokens(counted: DataFrame, tokenizer_path: str, key: str = "doc_id",
                   text: str = "text", edits: str = "edits") -> DataFrame:
    """Counts after the edits of each row.

    ``counted`` has the text, the columns of ``count_tokens`` and an array of
    (start, end, replacement) structs, applied one after another, each to the
    text that the ones before it left. Positions beyond the text mean its end;
    a null array is no edit and a null replacement deletes. Returns ``key``,
    ``n_tokens_before``, ``n_tokens``, ``n_chars`` and ``n_encoded``, the
    characters that had to be encoded.
    """
    kind = counted.schema[key].dataType.simpleString()
    load = tokenizer_on_executors(counted.sparkSession, tokenizer_path)

    def recount(batches):
        tokenizer = load()
        count = lambda piece: len(tokenizer.encode_text(piece))
        for batch in batches:
            rows = []
            texts = [t.decode("utf-8", "replace") for t in utf8(batch.column(1))]
            for body, chars, tokens, changes in zip(texts, *(c.to_pylist() for c in batch.columns[2:])):
                tree, encoded = CountTree(chars, tokens), 0
                before = tree.tokens
                for change in changes or ():
                    start, end, new = change.values()
                    start = min(start, len(body))
                    body, n = tree.edit(body, start, max(start, min(end, len(body))), new or "", count)
                    encoded += n
                rows.append((before, tree.tokens, len(body), encoded))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                names=[key, "n_tokens_before", "n_tokens", "n_chars", "n_encoded"])

    return counted.select(key, text, "leaf_chars", "leaf_tokens", edits).mapInArrow(
        recount, f"`{key}` {kind}, n_tokens_before long, n_tokens long, n_chars long, n_encoded long")
