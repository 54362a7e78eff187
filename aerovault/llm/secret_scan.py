"""Finds secrets such as keys and passwords in texts, and drops false findings with a random forest.

Every long run of letters, digits and + / _ - is a candidate. A forest trained on labelled
findings decides by the run's length, changes between kinds of characters, how much of it
dictionary words cover, its path and the words around it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerovault.session import cut_lineage

RUN = r"[A-Za-z0-9+/_\-]{16,}"
SECRET_WORDS = r"(?i)key|token|secret|passw|pwd|auth|credential"
SAMPLE_WORDS = r"(?i)example|dummy|sample|test|fixture|placeholder"
DICTIONARY_WORDS = 300
# Labelled findings that the forest is trained on, at most.
FIT_ROWS = 20_000
FEATURES = ("length", "changes", "digits", "capitals", "different", "covered", "sample_path", "secret_before",
            "assigned", "sample_near")


def frequent_words(docs: DataFrame, text: str = "text", number: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of three or more letters a-z."""
    words = docs.select(F.explode(F.split(F.lower(text), r"[\x20\x09-\x0D]+")).alias("word")).where(F.col("word").rlike("^[a-z]{3,}$"))
    return [r.word for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(number).collect()]


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """Rows (key, word_no, run_no, value, before, after, path): every run with the words around it.

    word_no counts the text's words from 0, run_no the runs of a word. Before a word's later
    runs stands what the word holds from the end of the last run but one.
    Null and empty texts have no candidates; a null key or path stays null. Training and
    scoring both read the candidates, so they are written once.
    """
    words = F.split(F.trim(F.regexp_replace(F.col(text), r"[\x20\x09-\x0D]+", " ")), " ", -1)
    near = lambda i: F.coalesce(F.get("words", i), F.lit(""))
    hits = F.filter(F.transform("words", lambda w, i: F.when(w.rlike(RUN), F.struct(
        i.alias("word_no"), w.alias("word"), F.when(i > 1, near(i - 2)).otherwise("").alias("second"),
        F.when(i > 0, near(i - 1)).otherwise("").alias("first"), near(i + 1).alias("after")))), lambda x: x.isNotNull())
    rows = docs.where(F.col(text).rlike(RUN)).select(
        F.col(key).alias("key"), (F.col(path) if path else F.lit(None)).cast("string").alias("path"), words.alias("words"))
    runs, between = F.regexp_extract_all("word", F.lit(RUN), F.lit(0)), F.split("word", RUN, -1)
    # Each run with the text between it and the one before, and with that one and the text before it.
    parts = F.arrays_zip(runs.alias("value"), F.slice(between, 1, F.size(runs)).alias("gap"),
                         F.concat(F.array(F.lit("")), F.slice(between, 1, F.size(runs) - 1)).alias("last_gap"),
                         F.concat(F.array(F.lit("")), F.slice(runs, 1, F.size(runs) - 1)).alias("last"))
    found = rows.select("key", "path", F.inline(hits)).select("*", F.posexplode(parts).alias("run_no", "part")).select(
        "*", "part.*")
    before = F.concat("last_gap", "last", "gap")
    return cut_lineage(found.select(F.col("key").alias(key), "word_no", "run_no", "value", F.when(
        F.col("run_no") == 0, F.concat_ws(" ", "second", "first", before)).otherwise(before).alias("before"), "after", "path"))


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the columns in FEATURES to candidates."""
    value, size = F.col("value"), F.length("value")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern))
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    words = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or r"\b\B"
    columns: dict[str, Column] = {
        "length": size.cast("double"),
        "changes": count(r"[0-9](?=[^0-9])|[a-z](?=[^a-z])|[A-Z](?=[^A-Z])") / size,
        "digits": count("[0-9]") / size, "capitals": count("[A-Z]") / size,
        "different": F.size(F.array_distinct(F.split(value, ""))) / size,
        "covered": 1 - F.length(F.regexp_replace(F.lower(value), words, "")) / size,
        "sample_path": flag(F.col("path").rlike(SAMPLE_WORDS)),
        "secret_before": flag(F.col("before").rlike(SECRET_WORDS)),
        "assigned": flag(F.col("before").rlike(r"[=:]\s*[\"']?$")),
        "sample_near": flag(F.concat_ws(" ", "before", "after").rlike(SAMPLE_WORDS)),
    }
    return found.withColumns(columns)


def train(labelled: DataFrame, dictionary: list[str], rows: int = FIT_ROWS, trees: int = 30) -> PipelineModel | None:
    """Fit the forest to candidates with a column secret (boolean), up to `rows` chosen by hash.

    None without labelled findings: then every candidate counts as a secret.
    """
    sample = labelled.where("secret is not null").orderBy(F.xxhash64("value", "before", "after")).limit(rows)
    sample = with_features(sample, dictionary).withColumn("label", F.col("secret").cast("double"))
    sample = cut_lineage(sample.select(*FEATURES, "label"))
    if sample.isEmpty():
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=1)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(sample)


def find_secrets(found: DataFrame, model: PipelineModel | None, dictionary: list[str], least: float = 0.5) -> DataFrame:
    """The candidates with probability `least` or more of being a secret, and that probability."""
    if model is None:
        return found.withColumn("probability", F.lit(1.0))
    scored = model.transform(with_features(found, dictionary))
    return scored.withColumn("probability", vector_to_array("probability")[1]).where(
        F.col("probability") >= least).select(*found.columns, "probability")
