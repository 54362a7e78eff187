"""Secrets learned from verdicts. All passwords and keys here are made up for the test."""

import random
import string

import pytest
from pyspark.sql import functions as F

from aerovault.llm import judged_secrets

VERDICTS = "doc_id long, position int, length int, confirmed boolean"


def test_candidates_stand_where_they_say(spark):
    texts = [None, "", "plain words only", "🛫 pw Zervo^525ka", "GET /seats?token=4qIxxN7b&page=2 and bkq_zL99xx",
             'password: "poldormir",\nAB12&cd34', "x" * 200_000 + "9", "postgres://ops:4IFX9LVW@db", "pw Zervo^525ka " * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("key", F.lit(1))
    rows = judged_secrets.candidates(docs).collect()
    for row in rows:
        text = texts[row.doc_id]
        assert text[row.position:row.position + len(row.value)] == row.value
        assert text[:row.position].endswith(row.before[-5:]) and text[row.position + len(row.value):].startswith(row.after)
    found = {(r.doc_id, r.value) for r in rows}
    assert {(3, "Zervo^525ka"), (4, "4qIxxN7b"), (4, "bkq_zL99xx"), (5, "poldormir"), (5, "AB12&cd34"), (6, texts[6]),
            (7, "4IFX9LVW")} <= found
    assert sorted(r.position for r in rows if r.doc_id == 8) == [3, 18, 33]
    assert not {r.doc_id for r in rows} & {0, 1, 2}


@pytest.fixture(scope="module")
def notes():
    """Texts with one string each, and whether it is a secret: only the word before tells."""
    draw = random.Random(5)
    made = []
    for i in range(600):
        value = "".join(draw.choices(string.ascii_letters + string.digits, k=draw.randint(10, 30))) + "7"
        name, secret = draw.choice([("password", True), ("api_key", True), ("etag", False), ("trace_id", False)])
        made.append((i, f"Notes of the desk\n{name}: {value}\nend", 18 + len(name) + 2, len(value), secret))
    return made


def test_learns_from_verdicts(spark, notes):
    docs = spark.createDataFrame([n[:2] for n in notes] + [(9000, None), (9001, "")], "doc_id long, text string")
    told = [(i, at, size, secret) for i, _, at, size, secret in notes if i % 5]
    # Repeated, undecided and misplaced verdicts, and one on a text that does not exist.
    odd = [told[0], told[0], (notes[0][0], notes[0][2], notes[0][3], None), (told[1][0], 1, 3, True), (77777, 0, 8, True)]
    found = judged_secrets.candidates(docs)
    model = judged_secrets.learn(judged_secrets.judged(found, spark.createDataFrame(told + odd, VERDICTS)))
    got = {(r.doc_id, r.position, len(r.value)) for r in judged_secrets.live_secrets(found, model).collect()}
    held_out = [n for n in notes if n[0] % 5 == 0]
    assert {g for g in got if g[0] % 5 == 0} == {(i, at, size) for i, _, at, size, secret in held_out if secret}


def test_without_verdicts_or_texts(spark, notes):
    docs = spark.createDataFrame([n[:2] for n in notes[:5]], "doc_id long, text string")
    none = spark.createDataFrame([], VERDICTS)
    for texts in (docs, docs.limit(0)):
        found = judged_secrets.candidates(texts)
        model = judged_secrets.learn(judged_secrets.judged(found, none))
        assert model is None and judged_secrets.live_secrets(found, model).count() == 0
