"""Finding benchmark passages in documents by Wu-Manber multi-pattern search.

The patterns are windows of ten consecutive words of a benchmark item (the
whole item if it is shorter). For patterns of one length m, the last words of
a position's window, its block, decide how far the search may jump: a shift
table holds for each block the distance from its last place in any pattern to
the pattern's end, and a block that is in no pattern skips m - 1 words at once.
Where the shift is zero, the block's bucket holds the patterns that end in it,
and a direct comparison confirms an occurrence.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.batches import map_texts, plain_words
from runnel.tables import read_table

WINDOW = 10
BLOCK = 2
BENCHMARK_BYTES = 64 << 20

RESULT = ("n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")


class PatternSearch:
    """Patterns of one length ``m`` with their item numbers."""

    def __init__(self, m: int, patterns: dict[tuple, set]):
        self.m, self.block = m, min(BLOCK, m)
        self.longest = m - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set]] = defaultdict(dict)
        for words, items in patterns.items():
            for end in range(self.block, m + 1):
                block = words[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.longest), m - end)
            self.buckets[words[-self.block:]][words] = items

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """Start and items of every occurrence, by start."""
        shift, longest, m, n = self.shift.get, self.longest, self.m, len(words)
        end = m
        if self.block == 2:
            while end <= n:
                block = (words[end - 2], words[end - 1])
                step = shift(block, longest)
                if step:
                    end += step
                else:
                    items = self.buckets[block].get(tuple(words[end - m:end]))
                    if items:
                        yield end - m, items
                    end += 1
        else:
            for start, word in enumerate(words):
                for items in self.buckets.get((word,), {}).values():
                    yield start, items


def compile_patterns(items: list[tuple]) -> list[PatternSearch]:
    """One search per pattern length from (item id, text) rows."""
    by_length: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = tuple(plain_words((text or "").encode()))
        m = min(WINDOW, len(words))
        if m:
            for i in range(len(words) - m + 1):
                by_length[m][words[i:i + m]].add("" if item is None else str(item))
    return [PatternSearch(m, patterns) for m, patterns in sorted(by_length.items())]


def scan(searches: list[PatternSearch], text: bytes) -> tuple[int, int, set]:
    """Words, words inside an occurrence, and the items that occur."""
    words = plain_words(text)
    found, hit = set(), set()
    for search in searches:
        for start, items in search.find(words):
            found |= items
            hit.update(range(start, start + search.m))
    return len(words), len(hit), found


def find_benchmark_text(docs: DataFrame, items: DataFrame, key: str = "doc_id",
                        text: str = "text", item_key: str = "item_id", item_text: str = "text"
                        ) -> DataFrame:
    """Per document: its words, those inside a benchmark window, the number of
    items with an occurring window, the SHA-256 of their sorted ids joined by
    commas, and whether any word is hit.

    Null texts have no words; items without words never occur; repeated items
    with one id count once; an empty benchmark hits nothing. The benchmark goes
    to every task, so its size is checked: one over ``BENCHMARK_BYTES`` of text
    is refused and has to be searched part by part.
    """
    size = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    if size > BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; at most {BENCHMARK_BYTES} "
                         "fit a task, so search it in parts")
    rows = docs.sparkSession.sparkContext.broadcast(
        [tuple(r) for r in items.select(item_key, item_text).collect()])

    def prepare():
        searches = compile_patterns(rows.value)

        def judge(texts: list[bytes]) -> list[list]:
            out = []
            for body in texts:
                n, hit, found = scan(searches, body)
                digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
                out.append((n, hit, len(found), digest, hit > 0))
            return [list(c) for c in zip(*out)]
        return judge

    return map_texts(docs, key, text, prepare, RESULT)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return find_benchmark_text(read_table(spark, data_dir, "documents"),
                               read_table(spark, data_dir, "benchmark"))
