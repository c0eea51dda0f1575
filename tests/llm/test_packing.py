import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from runnel.llm import packing as p


def test_plan_holds_every_piece_and_wastes_little():
    rng = random.Random(2)
    for n, capacity in [(0, 50), (7, 50), (9000, 64), (60000, 256)]:
        lengths = [min(capacity, int(rng.expovariate(4 / capacity)) + 1) for _ in range(n)]
        plan = p.plan_sequences(dict(Counter(lengths)), capacity)
        held = Counter()
        for pattern, copies in plan:
            assert sum(pattern) <= capacity
            for length in pattern:
                held[length] += copies
        assert held == Counter(lengths)
        if n > 100:
            least = -(-sum(lengths) // capacity)
            assert sum(c for _, c in plan) <= 1.01 * least + 1


def test_round_trip(spark):
    rng = random.Random(4)
    texts = [None, "", "a", *(" ".join(rng.choices(["one", "two", "drei", "ü"], k=rng.randrange(90)))
                              for _ in range(40)), "word " * 200]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                               "doc_id long, text string, part int")
    rows = p.pack_documents(df, p.tokenizer_file(), capacity=64).collect()
    library = Tokenizer.from_file(p.tokenizer_file())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        pieces, at = sorted(by_doc[i], key=lambda r: r.piece), 0
        for k, r in enumerate(pieces):
            assert (r.piece, r.start) == (k, at)
            assert r.length == 64 or k == 0
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length])
            at += r.length
        assert at == len(ids)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert p.pack_documents(df.where("false"), p.tokenizer_file()).count() == 0
