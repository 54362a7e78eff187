"""Balanced packing against the tokenizer's own ids and against plain rules, on small rows made up for the test."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from aerovault.llm import balanced_packing as bp


def test_pieces_join_to_the_documents_and_fill_their_sequences(spark):
    draw = random.Random(3)
    words = ["the", "Sky", "rivers", "ÄRGER", "naïve", "x1!", "don't", "\n", "東京", "<|endoftext|>"]
    texts = [None, "", " ", "same", "same"] + [" ".join(draw.choices(words, k=draw.randint(1, 300))) for _ in range(200)]
    texts.append("a long one " * 20_000)
    docs = spark.createDataFrame([(i, t, -1, -2) for i, t in enumerate(texts)], "doc_id int, text string, ids int, offset int")
    rows = bp.pack_balanced(docs.repartition(3), limit=256).collect()

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bp.TOKENIZER_FILE))
    found, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        found[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        pieces = sorted(found[i], key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    sizes = []
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist()
        sizes.append(sum(n for _, n in places))
    assert max(sizes) == 256 and all(size & (size - 1) == 0 for size in sizes)
    assert sum(size < 256 for size in sizes) <= 3 * 8


def test_blocks_cut_a_document_only_where_they_end(monkeypatch):
    monkeypatch.setattr(bp, "SEQUENCES_AT_ONCE", 4)
    packer = bp.Packer(16, 64, 100)
    import pyarrow as pa
    total = np.array([5, 200, 1, 30])
    ids = np.arange(total.sum(), dtype=np.uint32)
    batches = [*packer.add(pa.array([7, 8, 7, 9]), ids, total)]
    batches.append(packer.emit(len(packer.ids)))
    rows = [r for b in batches for r in b.to_pylist()]
    assert np.concatenate([np.frombuffer(r["ids"], "<u4") for r in rows]).tolist() == ids.tolist()
    assert [r["start"] for r in rows if r["key"] == 8] == sorted({r["start"] for r in rows if r["key"] == 8})
    assert len({r["sequence_id"] for r in rows}) == sum(len(bp.sequence_sizes(n, 16)) for n in (64, 64, 64, 44))


def test_each_document_goes_to_the_cheapest_sequence_with_room():
    lengths = np.random.default_rng(4).integers(1, 60, 400)
    sizes = bp.sequence_sizes(int(lengths.sum()), 256)
    rows = bp.fill_sequences(lengths, sizes, width=8)
    assert np.bincount(rows[:, 3], rows[:, 2]).tolist() == sizes

    # A plain search over all sequences finds the same costs.
    room, spent, queue = list(sizes), [0.0] * len(sizes), sorted(lengths.tolist())
    while queue:
        length = queue.pop()
        fitting = [s for s in range(len(sizes)) if room[s] >= length]
        to = min(fitting, key=lambda s: (spent[s], s)) if fitting else max(range(len(sizes)), key=lambda s: room[s])
        part = min(length, room[to])
        room[to] -= part
        spent[to] += bp.training_cost(part, 8)
        if part < length:
            queue = sorted([*queue, length - part])
    cost = np.bincount(rows[:, 3], bp.training_cost(rows[:, 2], 8))
    whole = np.array(sizes) == 256
    assert np.ptp(cost[whole]) <= np.ptp(np.array(spent)[whole]) * 1.2 + 1
    assert cost[whole].max() < 1.1 * cost[whole].mean()


def test_an_empty_table_has_no_pieces(spark):
    assert bp.pack_balanced(spark.createDataFrame([], "doc_id long, text string")).count() == 0
