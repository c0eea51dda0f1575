"""Near-duplicate documents by Order MinHash and banded alignment.

A sketch takes the three least hashes among a text's runs of five words, each
labelled with how often it occurred before, and keeps them in text order; two
texts agree in it if they share those runs in the same order. Texts that agree
in any of twelve sketches are candidates. Alignment verifies them: the longest
common sequence of five-word runs within a band around the diagonal, over all
runs of both, has to reach 0.8.

Texts that agree in a sketch form a group. Every text of a group is compared with
one other, its centre; those that are linked become a class. That takes as many pairs
as the groups have texts, and settles a large group of copies.

Many texts with the same passage agree in sketches without being alike. So a second
round takes all texts of the groups that are not settled, and compares every two of
different classes that can be similar at all. Runs are put in one order, the rarest
first. Two texts that have four in five runs in common share one among the first fifth of
both, where a common passage hardly counts, so no similar pair is lost.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.batches import map_texts, plain_words, small_batches, utf8
from runnel.llm.components import connected_components
from runnel.llm.key_filter import likely_rows
from runnel.llm.repeats import spread
from runnel.llm.word_hashes import WordHasher, mixed, powers, shingles
from runnel.session import scratch_path
from runnel.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 12
MINIMA = 3
COUNTERS = 20           # bits of a run's hash that choose its counter
COUNTER_PARTS = 16      # in which counters are added up
PART_BYTES = 32 << 20   # of runs whose rarest one task compares
PAIRS = 1 << 18         # of texts with a common run that a task looks at together
SEEDS = powers(0xD1342543DE82EF95, SKETCHES + 1)[1:, None]


def occurrences(values: np.ndarray) -> np.ndarray:
    """How often each value stood before in the array."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    place = np.arange(len(values))
    count = np.empty(len(values), dtype=np.uint64)
    count[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return count


def labelled_runs(runs: np.ndarray) -> np.ndarray:
    """A hash of every run and how often it occurred before."""
    return mixed(runs + occurrences(runs) * np.uint64(0x9E3779B97F4A7C15))


def order_sketches(runs: np.ndarray) -> np.ndarray:
    """One 64-bit value per sketch; none for a text without words."""
    if not len(runs):
        return np.empty(0, dtype=np.int64)
    labelled = labelled_runs(runs)
    if len(runs) > MINIMA:
        draws = mixed(labelled ^ SEEDS)
        chosen = np.sort(np.argpartition(draws, MINIMA, axis=1)[:, :MINIMA], axis=1)
    else:
        chosen = np.broadcast_to(np.arange(len(runs)), (SKETCHES, len(runs)))
    total = SEEDS[:, 0].copy()
    for column in chosen.T:
        total = mixed(total + labelled[column])
    return total.view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Common runs in order over all runs of both texts.

    Equal ends are stripped; between them a bit vector per row of the alignment
    table holds where the common sequence grows. Texts that differ in more runs
    than the threshold allows cannot pass, which bounds the band.
    """
    n, m = len(a), len(b)
    least = min(n, m)
    if least < SIMILARITY * max(n, m):
        return 0.0
    head = int(np.argmin(np.append(a[:least] == b[:least], False)))
    left = least - head
    tail = int(np.argmin(np.append(a[n - left:][::-1] == b[m - left:][::-1], False)))
    x, y = a[head:n - tail].tolist(), b[head:m - tail].tolist()
    places: dict[int, int] = {}
    for i, run in enumerate(x):
        places[run] = places.get(run, 0) | 1 << i
    reach = int((1 / SIMILARITY - 1) * max(n, m)) + 1
    band = (1 << 2 * reach + 1) - 1
    full = (1 << len(x)) - 1
    rows = full
    for j, run in enumerate(y):
        match = places.get(run)
        if match:
            match &= band << j - reach if j >= reach else band >> reach - j
            grown = rows & match
            rows = (rows + grown | rows - grown) & full
    common = head + tail + len(x) - rows.bit_count()
    return common / (n + m - common)


def sketch_documents(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, a digest of the words, the sketches, and the runs of every text
    with words."""
    def prepare():
        hasher = WordHasher()

        def sketch(texts: list[bytes]) -> list[list]:
            runs = [shingles(words, SHINGLE) for words in hasher(texts)]
            return [[hashlib.md5(b" ".join(plain_words(t))).digest() for t in texts],
                    [order_sketches(r).tobytes() for r in runs],
                    [(r >> np.uint64(32)).astype(np.uint32).tobytes() for r in runs]]
        return sketch

    return map_texts(docs, key, text, prepare, "digest binary, sketches binary, runs binary")


def verified_links(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """``pairs`` (doc, center) with ``similar``, from the runs of both."""
    def verify(batches):
        for batch in small_batches(batches):
            a, b = ([np.frombuffer(x, dtype=np.uint32) for x in utf8(c)] for c in batch.columns[2:])
            similar = [aligned_similarity(x, y) >= SIMILARITY for x, y in zip(a, b)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(similar, pa.bool_())],
                                             names=["doc", "center", "similar"])

    # Both joins read the runs by the same key, so Spark shuffles them once.
    kind = runs.schema["doc"].dataType.simpleString()
    runs = likely_rows(runs, pairs.select("doc").union(pairs.select("center")))
    pairs, a, b = pairs.distinct().alias("p"), runs.alias("a"), runs.alias("b")
    return (pairs.join(a, F.col("p.doc") == F.col("a.doc"))
            .join(b, F.col("p.center") == F.col("b.doc"))
            .select("p.doc", "p.center", "a.runs", F.col("b.runs").alias("center_runs"))
            .mapInArrow(verify, f"doc {kind}, center {kind}, similar boolean"))


def run_counts(texts: DataFrame) -> np.ndarray:
    """How often the runs of ``texts`` occur, by hash, in counters that several
    runs may share."""
    def count(batches):
        total = np.zeros(1 << COUNTERS, dtype=np.int64)
        for batch in batches:
            for runs in utf8(batch.column(0)):
                np.add.at(total, np.frombuffer(runs, dtype=np.uint32) >> np.uint32(32 - COUNTERS), 1)
        for part, n in enumerate(np.split(total, COUNTER_PARTS)):
            used = np.flatnonzero(n)
            if len(used):
                yield pa.RecordBatch.from_pydict({
                    "part": [part], "counter": [used.tobytes()], "n": [n[used].tobytes()]})

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros((1 << COUNTERS) // COUNTER_PARTS, dtype=np.int64)
        for counter, n in zip(*(c.to_pylist() for c in table.columns[1:])):
            total[np.frombuffer(counter, dtype=np.int64)] += np.frombuffer(n, dtype=np.int64)
        return pa.table({"part": table.column(0)[:1], "n": pa.array([total.tobytes()])})

    counts = texts.select("runs").mapInArrow(count, "part long, counter binary, n binary").groupBy(
        "part").applyInArrow(add, "part long, n binary").collect()
    total = np.zeros((COUNTER_PARTS, (1 << COUNTERS) // COUNTER_PARTS), dtype=np.int64)
    for part, n in counts:
        total[part] = np.frombuffer(n, dtype=np.int64)
    return total.ravel()


def rarest_runs(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A text's rarest runs, labelled, the rarest first: so many that a similar
    text has one of them among its own."""
    runs = runs.astype(np.uint64)
    labelled = labelled_runs(runs)
    order = np.lexsort((labelled, counts[runs >> np.uint64(32 - COUNTERS)]))
    least_common = int(np.ceil(SIMILARITY * len(runs) - 1e-6))
    return labelled[order[:len(runs) - least_common + 1]]


def possible_pairs(table: pa.Table) -> pa.Table:
    """Pairs of texts of different classes that share one of their rarest runs and
    have enough runs from there on to be similar."""
    size = np.asarray(table.column("size"))
    rare = [[np.frombuffer(x, dtype=kind) for x in table.column(name).to_pylist()]
            for name, kind in (("run", np.uint64), ("place", np.uint32))]
    owner = np.repeat(np.arange(len(size)), [len(x) for x in rare[0]])
    run, place = (np.concatenate(x) for x in rare)
    kind = np.asarray(table.column("component").combine_chunks().dictionary_encode().indices)[owner]
    order = np.lexsort((kind, run))
    run, kind, owner = run[order], kind[order], owner[order]
    left = size[owner] - place[order]
    run_ends = np.append(run[1:] != run[:-1], True)
    class_ends = run_ends | np.append(kind[1:] != kind[:-1], True)
    behind_run, behind_class = (np.repeat(at := np.flatnonzero(ends) + 1, np.diff(at, prepend=0))
                                for ends in (run_ends, class_ends))
    others = behind_run - behind_class  # that have the same run, in classes further on
    total, at, found = np.cumsum(others), 0, []
    while at < len(others):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIRS, "right")))
        i = np.repeat(np.arange(at, to), others[at:to])
        j = spread(behind_class[at:to], others[at:to])
        a, b = owner[i], owner[j]
        fit = np.minimum(left[i], left[j]) * (1 + SIMILARITY) >= SIMILARITY * (size[a] + size[b]) - 1e-6
        found.append(np.unique(np.minimum(a, b)[fit] << 32 | np.maximum(a, b)[fit]))
        at = to
    pairs = np.unique(np.concatenate(found))
    return pa.table({"doc": table.column("doc").take(pairs >> 32),
                     "center": table.column("doc").take(pairs & 0xFFFFFFFF)})


def pairs_by_rare_runs(texts: DataFrame) -> DataFrame:
    """Every pair (``doc``, ``center``) of ``texts`` (``doc``, ``component``, ``runs``)
    of different components that may be similar."""
    size = texts.agg(F.sum(F.octet_length("runs"))).first()[0] or 0
    parts = size // PART_BYTES + 8
    counts = texts.sparkSession.sparkContext.broadcast(run_counts(texts))

    def find(batches):
        for batch in small_batches(batches):
            rows = []
            for i, text in enumerate(utf8(batch.column(2))):
                runs = np.frombuffer(text, dtype=np.uint32)
                rare = rarest_runs(runs, counts.value)
                part = rare % np.uint64(parts)
                for number in np.unique(part).tolist():
                    place = np.flatnonzero(part == number)
                    rows.append((i, number, len(runs), rare[place].tobytes(), place.astype(np.uint32).tobytes()))
            if rows:
                owner, *columns = map(pa.array, zip(*rows))
                yield pa.RecordBatch.from_arrays([*(c.take(owner) for c in batch.columns[:2]), *columns],
                                                 names=["doc", "component", "part", "size", "run", "place"])

    kind = texts.schema["doc"].dataType.simpleString()
    return (texts.select("doc", "component", "runs")
            .mapInArrow(find, f"doc {kind}, component {kind}, part long, size long, run binary, place binary")
            .groupBy("part").applyInArrow(possible_pairs, f"doc {kind}, center {kind}"))


def groups_of(sketched: DataFrame) -> DataFrame:
    """``group`` and ``doc`` for every sketch of every text."""
    numbers = F.transform(F.sequence(F.lit(0), F.lit(SKETCHES - 1)), lambda i: F.conv(
        F.hex(F.substring("sketches", i * 8 + 1, F.lit(8))), 16, -10).cast("long"))
    return sketched.select("doc", F.posexplode(numbers).alias("sketch", "value")).select(
        "doc", F.xxhash64("sketch", "value").alias("group"))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``class_id`` and ``n_links`` of every row.

    ``class_id`` is the least key among the documents linked with a row, its
    own if there are none; ``n_links`` counts the verified links of its text.
    Texts with the same words are copies and share a class. Null and empty
    texts, and rows with a null key, are like nothing else.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    sketched = stored(sketch_documents(docs, key, text).withColumnRenamed(key, "doc"), "sketches")
    worded = sketched.where("octet_length(runs) > 0 and doc is not null")
    texts = stored(worded.groupBy("digest").agg(F.min("doc").alias("doc")), "texts")
    runs = worded.select("doc", "runs")

    def linked(pairs: DataFrame, runs: DataFrame) -> DataFrame:
        return stored(verified_links(pairs, runs).where("similar").select(
            F.least("doc", "center").alias("a"), F.greatest("doc", "center").alias("b")), "links")

    def classes_of(links: DataFrame) -> DataFrame:
        return connected_components(links.distinct()).withColumnRenamed("node", "doc")

    groups = groups_of(texts.join(worded.select("doc", "sketches"), "doc"))
    centres = groups.groupBy("group").agg(F.min("doc").alias("center"), F.max("doc").alias("last")).where(
        "center != last").select("group", "center")
    groups = stored(groups.join(centres, "group").where("doc != center"), "groups")
    links = linked(groups.select("doc", "center"), runs)
    parts = classes_of(links)
    classed = groups.join(parts, "doc", "left").select("group", "doc", F.coalesce("component", "doc").alias("component"))
    unsettled = classed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low != high")
    again = classed.join(unsettled, "group", "left_semi").select("doc", "component").distinct()
    open_texts = stored(again.join(runs, "doc"), "unsettled")
    more = linked(pairs_by_rare_runs(open_texts), open_texts.select("doc", "runs"))
    if not more.isEmpty():
        links = links.union(more)
        parts = classes_of(links)
    links = links.distinct()
    degree = links.select(F.explode(F.array("a", "b")).alias("doc")).groupBy("doc").count()
    classes = texts.join(parts, "doc", "left").join(degree, "doc", "left").select(
        "digest", F.coalesce("component", "doc").alias("class_id"),
        F.coalesce("count", F.lit(0)).alias("n_links"))
    known = worded.select("doc", "digest").join(classes.select("digest", "class_id", "n_links"), "digest")
    alone = sketched.where("octet_length(runs) = 0 or doc is null").select(
        "doc", F.col("doc").alias("class_id"), F.lit(0).alias("n_links"))
    return known.select("doc", "class_id", "n_links").union(alone).select(
        F.col("doc").alias(key), "class_id", F.col("n_links").cast("long").alias("n_links"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
