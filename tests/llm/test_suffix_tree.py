"""The suffix tree against a plain one that counts tuples of words."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from aerovault.llm import suffix_tree


def plain_scores(texts, learned):
    """The log10 probability of each text, and the number of words in the longest context held."""
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    single = Counter(w for t, known in zip(tokens, learned) if known for w in t)
    total = sum(single.values())
    chance = {(d, i): (single[w] + 0.1) / (total + 0.1 * (len(single) + 1)) for d, t in enumerate(tokens) for i, w in enumerate(t)}
    growing, held_before, deepest, length = set(chance), {()}, 0, 0
    while growing:
        length += 1
        places = {(d, i): tuple(tokens[d][i - length:i]) for d, i in growing if i >= length}
        next_words = {}
        for (d, i), context in places.items():
            if learned[d]:
                next_words.setdefault(context, Counter())[tokens[d][i]] += 1
        gain = Counter()
        for (d, i), context in places.items():
            if learned[d]:
                n, x, p = sum(next_words[context].values()), next_words[context][tokens[d][i]], chance[d, i]
                gain[context] += math.log((x - 1 + math.sqrt(n) * p) / (n - 1 + math.sqrt(n)) / p)
        held = {c for c, g in gain.items() if g > 1 and sum(next_words[c].values()) >= 2}
        for (d, i), context in places.items():
            if context in held:
                n, x = sum(next_words[context].values()), next_words[context][tokens[d][i]]
                chance[d, i] = (x + math.sqrt(n) * chance[d, i]) / (n + math.sqrt(n))
                deepest = length
        growing = {place for place, c in places.items() if len(next_words.get(c, ())) > 1 and (c in held or c[1:] in held_before)}
        held_before = held
    return [sum(math.log10(chance[d, i]) for i in range(len(t))) for d, t in enumerate(tokens)], deepest


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    phrases = [[draw.choice(words) for _ in range(draw.randint(3, 9))] for _ in range(12)]
    made = [" ".join(w for _ in range(draw.randint(1, 9)) for w in draw.choice([*phrases, [draw.choice(words)]])) for _ in range(120)]
    # Made-up phrases of the same words with different ends.
    ends = [f"{a} so it goes on {b}" for a, b in (("Red", "left"), ("blue", "right")) for _ in range(30)]
    return [None, "", " \n", "one", "ha " * 500, *made, *ends, *made[:10]]


def test_scores_equal_a_plain_tree(spark, texts, monkeypatch):
    monkeypatch.setattr(suffix_tree, "BLOCK_BYTES", 2000)
    learned = [i % 10 != 7 for i in range(len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = suffix_tree.score_documents(docs.selectExpr("*", "doc_id % 10 != 7 as learn"), "learn").collect()
    expected, deepest = plain_scores(texts, learned)
    assert deepest > 2
    assert [r.score for r in sorted(found)] == pytest.approx(expected, rel=1e-4)
    assert not spark.catalog.listDatabases("suffix_tree_*")


def test_workers_get_few_blocks_at_a_time(spark, monkeypatch):
    each = suffix_tree._each

    def counted(step, schema):
        def few(batches):
            for batch in batches:
                assert batch.num_rows <= 4
                yield batch

        return lambda rows: each(step, schema)(rows.mapInArrow(few, rows.schema))

    monkeypatch.setattr(suffix_tree, "BLOCK_BYTES", 200)
    monkeypatch.setattr(suffix_tree, "_each", counted)
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(size)
    # Made-up texts of some 200 bytes each.
    words = "concat_ws(' ', transform(sequence(1, 50), i -> substring(md5(concat(id, i)), 1, 3)))"
    docs = spark.range(80, numPartitions=1).selectExpr("id as doc_id", f"{words} as text", "true as learn")
    assert suffix_tree.score_documents(docs, "learn").count() == 80
    assert spark.conf.get(size) == before


def test_trying_contexts_of_a_block_takes_little_memory():
    # Made-up words of five letters and a space, as many as a block holds, in texts of a hundred.
    draw = np.random.default_rng(5)
    texts = suffix_tree.BLOCK_BYTES // 600
    keys = np.sort(np.r_[draw.integers(1, 1 << 63, 20000).astype(np.uint64), suffix_tree.END])
    words = (draw.random(texts * 100) ** 3 * 20000).astype(np.int32)
    block = suffix_tree.Block(keys, words, np.full(texts, 100), np.full(texts, True))
    every = np.arange(len(block.number))
    growth = suffix_tree.Growth(np.zeros(texts), every, np.full(len(every), 1e-4), np.ones(len(every), bool), np.full(len(every), -1))

    def answers(keys, figures):
        figures()
        return {"totals": suffix_tree._pack(np.full(len(keys), 3.0))}

    tracemalloc.start()
    try:
        start = lambda: suffix_tree.lengthen(block, growth, 1)
        seen = [answers(*suffix_tree._resume(start(), []))]
        held = [answers(*suffix_tree._resume(start(), [seen]))]
        suffix_tree._resume(start(), [seen, held])
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()
