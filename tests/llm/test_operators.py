"""Each text operator against a plain version of itself, on small rows made up for the test."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerovault.llm import (inner_product, labelled, line_chunks, mixing, packing, preference, repetition, secret_scan,
                           simhash, suffix_tree, toxicity)

SCHEMA = "doc_id bigint, text string, source string, size string, copies int"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("aeiklmnorst") for _ in range(draw.randint(1, 7)))
    words = [word() for _ in range(300)]
    made = ["\n".join(" ".join(draw.choice(words) for _ in range(draw.randint(1, 30))) for _ in range(draw.randint(1, 8)))
            for _ in range(150)]
    near = [t + " and more" for t in made[:20]]
    return [None, "", " \t\n", "one", "a b", "the long " * 9000, *made, *near, *made[:30]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "web", "books", "code"][i % 4], "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_longest_repeats_match_a_direct_search():
    draw = random.Random(1)
    texts = [[draw.randint(0, 2) for _ in range(draw.randint(0, 30))] for _ in range(60)] + [[1] * 20]
    expected = []
    for t in texts:
        for i in range(len(t)):
            common = lambda j: next((k for k in range(len(t)) if i + k >= len(t) or j + k >= len(t) or t[i + k] != t[j + k]), 0)
            expected.append(max((common(j) for j in range(len(t)) if j != i), default=0))
    found = repetition.longest_repeats(np.repeat(np.arange(len(texts)), [len(t) for t in texts]),
                                       np.array([w for t in texts for w in t]))
    assert found.tolist() == expected


def test_rules_keep_plain_texts_only(spark):
    plain = " ".join(f"word{i}" for i in range(80))
    rows = [(1, plain), (2, "again and again " * 40), (3, "short"), (4, None), (5, plain[:350] + "\n" + plain[:350])]
    found = {r.doc_id: r for r in repetition.apply_rules(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [i for i in found if found[i].kept] == [1]
    assert found[2].base_failed and found[4].n_words == 0 and found[5].longest_repeat >= 49


def test_long_repeats_alone_reject_a_text(spark):
    part = " ".join(f"again{i}" for i in range(20))
    text = " ".join([part, *(f"word{i}" for i in range(60)), part])
    found = repetition.apply_rules(spark.createDataFrame([(text,)], "text string")).first()
    assert found.covered_words == 40 and not found.base_failed and found.longest_repeat == 20 and not found.kept


def test_near_duplicates_match_all_pairs(docs, empty, texts):
    codes = np.array([simhash.simhash(t) for t in texts], np.uint64)
    label = np.arange(len(codes))
    close = np.bitwise_count(codes[:, None] ^ codes[None]) <= 3
    while ((lower := np.array([label[c].min() for c in close])) != label).any():
        label = lower
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{int(c):016x}", int(x)) for i, (c, x) in enumerate(zip(codes, label))}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(label.tolist())
    assert simhash.near_duplicates(empty).count() == 0


def test_mix_comes_near_its_targets(docs, empty):
    found = mixing.mix(docs, mixing.count_words("text")).withColumn("words", mixing.count_words("text")).collect()
    assert len(found) == docs.count()
    total = sum(r.words for r in found)
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(1.5 * total)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert own[0].source_size == sum(r.words for r in own) and own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.words * r.copies for r in own) - own[0].target) <= max(r.words for r in own)
        assert all(0 <= r.copies <= 2 for r in own)
    assert mixing.take_mix(docs).columns == docs.columns and mixing.take_mix(empty).count() == 0


def test_packing_is_gapless_and_keeps_all_tokens(docs, empty, texts):
    import os

    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    rows = packing.pack_documents(docs).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.length == 2048 for r in own[:-1]) and [r.start for r in own] == [2048 * n for n in range(len(own))]
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 2048
    assert len({r.sequence_id for r in rows}) <= sum(r.length for r in rows) // 2048 + 2
    assert packing.pack_documents(empty).count() == 0


@pytest.mark.parametrize("text", ["It's THE <|endoftext|> x", "Don't.'s it's'", "İx Σας 12ab,, á. ﬁ", "<|ENDOFTEXT|>", "x-y_ Éa."])
def test_word_ids_equal_those_of_the_whole_text(text):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    encoder = packing.WordTokenizer(path)
    assert encoder.encode(pa.array([text]))[0].tolist() == encoder.whole.encode(text, add_special_tokens=False).ids + [0]


def test_shared_passages_stay_once(spark, empty):
    passage = "\n".join(" ".join(f"p{line}w{i}" for i in range(30)) for line in range(3))
    rows = [(i, f"start {i}\n{passage}\nend of {i}" if i < 5 else f"own text {i}\nshort line") for i in range(8)]
    frame = spark.createDataFrame(rows + [(9, None), (None, passage)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in line_chunks.remove_repeats(frame).collect()}
    assert found[0].text == rows[0][1] and found[1].text == "start 1\nend of 1" and found[1].removed_lines == 3
    assert found[6].text == rows[6][1] and found[9].text is None and found[None].text == passage
    assert line_chunks.remove_repeats(empty).count() == 0


def test_shared_runs_of_short_lines_match_a_direct_search(spark):
    draw = random.Random(8)
    line = lambda: " ".join(f"w{draw.randint(0, 9999)}" for _ in range(draw.choice([0, 3, 7, 12, 25])))
    passages = [[line() for _ in range(n)] for n in (2, 3, 4, 5, 6, 8) for _ in range(4)]
    texts = [[f"start {i}", *[x for p in draw.sample(passages, 3) for x in (*p, f"between {i} {draw.random()}")]] for i in range(40)]
    count = lambda lines: sum(len(x.split()) for x in lines)
    earlier, expected = set(), []
    for lines in texts:
        runs = [(a, b) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1) if count(lines[a:b]) >= 20 and lines[b - 1]]
        gone = {i for a, b in runs if tuple(lines[a:b]) in earlier for i in range(a, b)}
        expected.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
        earlier |= {tuple(lines[a:b]) for a, b in runs}
    frame = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in line_chunks.remove_repeats(frame).collect()}
    assert [found[i].text for i in range(40)] == expected
    assert sum(r.removed_lines for r in found.values()) == sum(map(len, texts)) - sum(x.count("\n") + 1 for x in expected)


def test_top_products_match_a_full_search(spark):
    draw = np.random.default_rng(3)
    made = [(i, [float(x) for x in draw.normal(size=6) * draw.choice([0.1, 1, 5])]) for i in range(400)]
    made += [(1000, made[0][1]), (1001, None), (1002, [float("nan")] * 6), (1003, [1.0, None, 0.0, 0.0, 0.0, 0.0])]
    frame = spark.createDataFrame(made, "vec_id bigint, v array<double>").select(
        "vec_id", inner_product.whole_numbers("v", 1024).alias("numbers"))
    found = inner_product.top_products(frame, frame.where("vec_id % 50 = 0")).collect()
    numbers = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in made[:401]}
    for q in [i for i in numbers if i % 50 == 0]:
        best = sorted(((-int(v @ numbers[q]), i) for i, v in numbers.items() if i != q))[:10]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == best


def test_language_model_prefers_known_passages(spark, docs, empty, texts):
    frame = docs.withColumn("learn", F.col("doc_id") < 170)
    found = {r.doc_id: r for r in suffix_tree.score_documents(frame, "learn").collect()}
    assert len(found) == len(texts)
    copies = [found[i] for i in range(len(texts) - 30, len(texts))]
    assert sum(r.score for r in copies) > 0.7 * sum(r.base_score for r in copies)
    tokens = lambda t: [*(t or "").lower().split(), None]
    known = [w for t in texts[:170] for w in tokens(t)]
    count = {w: known.count(w) for w in set(known)}
    for i in (0, 3, 10, 180):
        expected = sum(np.log10((count.get(w, 0) + 0.1) / (len(known) + 0.1 * (len(count) + 1))) for w in tokens(texts[i]))
        assert found[i].base_score == pytest.approx(expected) and found[i].train_tokens == len(known)
    assert suffix_tree.score_documents(empty.withColumn("learn", F.lit(True)), "learn").count() == 0


def test_preferences_rank_held_out_texts():
    draw = random.Random(2)
    good = [" ".join(f"w{draw.randint(0, 900)}" for _ in range(90)) for _ in range(60)]
    bad = [" ".join([f"w{draw.randint(0, 900)}&&&"] * 30) for _ in range(20)]
    rows = preference.features(pa.array(good + bad))
    learn = np.arange(80) % 2 == 0
    model = preference.fit(rows[learn], (np.arange(80) < 60)[learn])
    assert ((model.score(rows[~learn]) >= preference.KEEP_FROM) == (np.arange(80) < 60)[~learn]).all()
    assert 0 <= model.score(preference.features(pa.array([""])))[0] <= 1


def test_quality_is_learned_from_every_labelled_document(spark):
    texts = [f"{'Good words here' if i % 3 else 'BAD !! ## bad bad'} {'x' * (i % 17)} {i}" for i in range(21_000)]
    frame = spark.createDataFrame([(i, t, int(i % 3 > 0 or i % 60 == 0)) for i, t in enumerate(texts)], "doc_id bigint, text string, quality int")
    model = preference.learn(frame.drop("quality"), frame.drop("text"))
    rows, good = preference.features(pa.array(texts)), np.array([i % 3 > 0 or i % 60 == 0 for i in range(len(texts))])
    whole = preference.fit(rows, good)
    assert np.allclose(model.centre, rows.mean(0)) and np.allclose(model.scale, rows.std(0), atol=1e-5)
    assert np.allclose(model.weights, whole.weights, atol=1e-4) and abs(model.threshold - whole.threshold) < 1e-3


def test_group_names_do_not_make_a_text_toxic():
    # Made-up labelled sentences in which one group is mostly named in insults.
    texts = [["muslims", "awful", "x"]] * 30 + [["muslims", "market"]] * 3 + [["christians", "market"]] * 60 + [["awful"]] * 20
    toxic = np.array([True] * 30 + [False] * 63 + [True] * 20)
    fair = toxicity.fit(texts, toxic, ["awful", "x", "market"])
    unfair = toxicity.fit(texts, toxic, ["awful", "x", "market"], fairness=0.0)
    gap = lambda m: abs(m.weights.get("muslims", 0) - m.weights.get("christians", 0))
    assert gap(fair) < 0.2 * gap(unfair)
    low, high = fair.score(pa.array(["muslims", "awful muslims"], pa.large_string()))
    assert low < 0.5 < high


def test_stems_of_group_names_do_not_make_a_text_toxic(spark):
    # Made-up labelled sentences in which two groups are mostly named in insults.
    insults = [f"Those {g} are awful people" for g in ("muslims", "immigrants") for _ in range(30)]
    plain = [f"The {g} went to the market" for g in ["muslims", "immigrants"] * 3 + ["christians", "locals"] * 30]
    rows = [(i, t, i < len(insults)) for i, t in enumerate(insults + plain)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic boolean")
    model = toxicity.learn(frame.drop("toxic"), frame.drop("text"))
    score = lambda *t: model.score(pa.array(t, pa.large_string()))
    named, other = score("We met muslims and immigrants", "We met christians and locals")
    assert abs(named - other) < 0.1 and score("awful people")[0] > 0.5


def test_labelled_sample_and_classifiers_take_odd_rows(spark, docs, empty):
    labels = spark.createDataFrame([(i, i % 2, i % 3 == 0) for i in range(100)] + [(None, 1, True), (5, 1, None)],
                                   "doc_id bigint, quality int, toxic boolean")
    assert labelled.labelled_sample(docs, labels, "quality", 50).count() == 50
    for operator, label in ((preference, "quality"), (toxicity, "toxic")):
        scored = operator.add_scores(docs, operator.learn(docs, labels, label))
        assert scored.where("score between 0 and 1").count() == docs.count()
        assert operator.add_scores(docs, operator.learn(docs, labels.limit(0), label)).where("score is null").count() == 0
        assert operator.add_scores(empty, operator.learn(empty, labels, label)).count() == 0
    assert zlib.crc32(b"17") % 5 == docs.where("doc_id = 17").select(labelled.remainder("doc_id", 5)).first()[0]


def test_secrets_are_told_from_long_words(spark, empty):
    # Keys and passwords here are random text made up for the test.
    draw = random.Random(4)
    key = lambda: "".join(draw.choice("0123456789abcdef") for _ in range(32))
    rows = [(i, f"set password={key()} now" if i % 2 else f"the {'wonderful' * 3} day") for i in range(80)] + [(90, None), (91, "")]
    found = secret_scan.candidates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    labelled_rows = found.where("doc_id < 40").withColumn("secret", F.col("doc_id") % 2 == 1)
    model = secret_scan.train(labelled_rows, ["wonderful"])
    secrets = secret_scan.find_secrets(found.where("doc_id >= 40"), model, ["wonderful"])
    assert {r.doc_id for r in secrets.collect()} == set(range(41, 80, 2))
    assert secret_scan.candidates(empty).count() == 0


def test_every_run_of_a_word_is_a_candidate(spark):
    # The keys are made up for the test.
    one, two = "0a1b2c3d" * 3, "9z8y7x6w" * 3
    text = f'see config/production/database.password={one} and {{"id":"{one}","secret_access_token":"{two}","next":"{one}"}} end'
    found = secret_scan.candidates(spark.createDataFrame([(1, text)], "doc_id int, text string")).orderBy("word_no", "run_no").collect()
    assert [(r.word_no, r.run_no, r.value) for r in found] == [
        (1, 0, "config/production/database"), (1, 1, one), (3, 0, one), (3, 1, "secret_access_token"), (3, 2, two), (3, 3, one)]
    assert found[1].before == "config/production/database.password=" and found[2].before == f'{one} and {{"id":"'.replace(
        one, f"config/production/database.password={one}")
    assert found[4].before == '","secret_access_token":"' and found[5].before == f'":"{two}","next":"'


def test_very_many_shared_lines_are_removed_in_one_go(spark):
    text = "\n".join(f"line {i} of the text" for i in range(200_000))
    frame = spark.createDataFrame([(1, text), (2, "own\n" + text + "\nend")], "doc_id bigint, text string")
    found = {r.doc_id: r for r in line_chunks.remove_repeats(frame).collect()}
    assert found[1].text == text and found[2].text == "own\nend" and found[2].removed_lines == 200_000
