"""The corpus pipeline and its stages, on small documents made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
          "n_words int, kept string, copies int, target int, removed_lines int, size string")
CLASHING = (-5, "mine", 777, 88, 99, "own")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(9)
    text = lambda n: " ".join("".join(draw.choice("aeiklmnorst") for _ in range(draw.randint(3, 8))) for _ in range(n))
    passage = "\n".join(text(30) for _ in range(3))
    texts = [text(120) for _ in range(40)]
    texts += [f"{text(90)}\n{passage}\n{text(60)}" for _ in range(5)]
    texts += [texts[0], texts[0], None, "", "short", "again and again " * 60, text(9000)]
    rows = [(i, t, "en" if i % 9 else None, ["web", "books", None][i % 3], len(t or ""), *CLASHING) for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("docs"))
    spark.createDataFrame(rows + rows[:2], SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_the_columns_of_the_documents(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = stage(spark, docs, folder)
    assert found.schema.names == docs.schema.names
    rows = found.collect()
    assert rows and {tuple(r)[5:] for r in rows} == {CLASHING}
    before = {r.doc_id: r for r in docs.collect()}
    changed = {r.doc_id for r in rows if tuple(r) != tuple(before[r.doc_id])}
    # The passage stays in document 40, and the text of document 0 in no other one.
    assert changed == ({41, 42, 43, 44, 45, 46} if name == "line_dedup" else set())
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_the_whole_run_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    # Line dedup empties the copies 45 and 46; of these two equal texts one stays. The rules reject 47 to 50.
    assert kept & {45, 46, 47, 48, 49, 50} <= {45} and len(kept) > 30
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 2048
