"""Finds live passwords and keys in texts, learned from strings that people have judged.

A candidate is a string between blanks, quotes and separators that has a digit, mixed case or
a mark in it, or follows an assignment. What stands around it is weighed by a regression over
its neighbouring words; a random forest then decides by that weight and the string's form.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerovault.session import cut_lineage

# What can stand in a secret: all but blanks, quotes and the signs that separate names from values.
INNER = r"""[^\s"'`=,:;@]"""
STRING = rf"""(?<!{INNER})(?:(?<=[=:]\s?["']?)|(?={INNER}*?(?:[0-9]|[a-z][A-Z]|[!$%^*~+&_\-]))){INNER}{{6,}}+"""
# Characters before and after a string that are searched for its neighbouring words.
NEAR = 80
# Judged strings that the model is trained on, at most.
FIT_ROWS = 100_000
FORM = ("length", "changes", "digits", "capitals", "marks", "different", "hexadecimal", "longest_word")


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """Rows (key, position, value, before, after, top): every string that could be a secret.

    position counts characters from 0. top is the path, if there is one, and the start of the
    text. Null and empty texts have none. Repeated rows give repeated candidates.
    """
    start = F.substring_index(F.substring(F.col(text), 1, NEAR), "\n", 1)
    top = F.concat_ws(" ", F.col(path).cast("string"), start) if path else start
    strings, between = F.regexp_extract_all("text", F.lit(STRING), F.lit(0)), F.split("text", STRING, -1)
    # As the output of a generator, a text is searched once and not anew for each column.
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), top.alias("top")).where(F.col("text").rlike(STRING)).select(
        "key", "top", F.monotonically_increasing_id().alias("row"),
        F.explode(F.array(F.struct(strings.alias("strings"), between.alias("between")))).alias("found")).select("key", "top", "row", "found.*")
    # Of the text between two strings, only its length and its ends are needed.
    gaps = F.transform("between", lambda g: F.struct(
        F.length(g).alias("size"), F.right(g, F.lit(NEAR)).alias("last"), F.left(g, F.lit(NEAR)).alias("first")))
    parts = F.arrays_zip(F.col("strings").alias("string"), F.slice("gaps", 1, F.size("strings")).alias("gap"),
                         F.slice("gaps", 2, F.size("strings")).alias("next"))
    rows = rows.withColumn("gaps", gaps).select("key", "top", "row", F.posexplode(parts).alias("number", "part")).select(
        "key", "top", "row", "number", "part.*")
    in_text = Window.partitionBy("row").orderBy("number")
    # In a web address, the name of the next parameter is no part of the value before.
    value = F.when(F.col("next.first").startswith("="), F.regexp_replace("string", "&[^&]*$", "")).otherwise(F.col("string"))
    rows = rows.withColumns({
        "position": (F.sum(F.col("gap.size") + F.length("string")).over(in_text) - F.length("string")).cast("int"),
        "before": F.right(F.concat(F.lag("string", 1, "").over(in_text), "gap.last"), F.lit(NEAR)), "value": value})
    after = F.concat(F.substr("string", F.length("value") + 1), "next.first")
    return rows.where("value != ''").select(F.col("key").alias(key), "position", "value", "before", after.alias("after"), "top")


def _described(found: DataFrame) -> DataFrame:
    """Add the words around each candidate and the columns in FORM."""
    value, size = F.col("value"), F.length("value")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    line_before, line_after = F.substring_index("before", "\n", -1), F.substring_index("after", "\n", 1)
    word = r"[\p{L}_]+"
    before = F.reverse(F.regexp_extract_all(F.lower(line_before), F.lit(word), F.lit(0)))
    after = F.regexp_extract_all(F.lower(line_after), F.lit(word), F.lit(0))
    named = lambda name, x: F.concat(F.lit(name), F.coalesce(x, F.lit("")))
    words = F.concat(
        F.array(named("1 ", F.get("_before", 0)), named("2 ", F.get("_before", 1)), named("3 ", F.get("_before", 2)),
                F.concat(named("12 ", F.get("_before", 1)), named(" ", F.get("_before", 0))),
                named("after ", F.get("_after", 0)), named("after2 ", F.get("_after", 1)),
                named("from ", F.right(line_before, F.lit(1))), named("to ", F.left(line_after, F.lit(1)))),
        F.transform(F.slice("_before", 1, 8), lambda w: F.concat(F.lit("line "), w)),
        F.transform(F.regexp_extract_all(F.lower("top"), F.lit(word), F.lit(0)), lambda w: F.concat(F.lit("top "), w)))
    return found.withColumns({"_before": before, "_after": after}).withColumns({
        "words": words, "length": size.cast("double"),
        "changes": count(r"[0-9](?=[^0-9])|[a-z](?=[^a-z])|[A-Z](?=[^A-Z])"), "digits": count("[0-9]"),
        "capitals": count("[A-Z]"), "marks": count("[^A-Za-z0-9]"),
        "different": F.size(F.array_distinct(F.split(value, ""))) / size,
        "hexadecimal": value.rlike(r"^[0-9a-f\-]+$").cast("double"),
        "longest_word": F.coalesce(F.array_max(F.transform(
            F.regexp_extract_all("value", F.lit("[a-z]+"), F.lit(0)), F.length)), F.lit(0)) / size,
    }).drop("_before", "_after")


@dataclass
class SecretModel:
    """What is around a string, weighed by surroundings, then the verdict of the forest."""

    surroundings: PipelineModel
    forest: PipelineModel

    def probabilities(self, found: DataFrame) -> DataFrame:
        """The candidates and the probability that each is a live secret."""
        scored = self.forest.transform(_weighed(self.surroundings, _described(found)))
        return scored.select(*found.columns, vector_to_array("probability")[1].alias("chance"))


def _weighed(surroundings: PipelineModel, rows: DataFrame) -> DataFrame:
    return surroundings.transform(rows).withColumn("around", vector_to_array("rawPrediction")[1]).drop(
        "rawPrediction", "probability", "prediction", "hashed")


def judged(found: DataFrame, verdicts: DataFrame, key: str = "doc_id") -> DataFrame:
    """Candidates of the texts with verdicts, with a column secret.

    verdicts has rows (key, position, length, confirmed). A text with any verdict has one for
    each of its secrets, so its other strings are none. Strings whose verdict is null, or
    that have different ones, are left out; repeated verdicts count once.
    """
    verdict = verdicts.groupBy(key, "position", "length").agg(
        F.min("confirmed").alias("least"), F.max("confirmed").alias("most"))
    texts = verdicts.where("confirmed is not null").select(key).distinct()
    rows = found.withColumn("length", F.length("value")).join(texts, key, "left_semi").join(
        verdict.withColumn("known", F.lit(True)), [key, "position", "length"], "left")
    return rows.where("known is null or least = most").withColumn("secret", F.coalesce("most", F.lit(False))).select(
        *found.columns, "secret")


def learn(labelled: DataFrame, rows: int = FIT_ROWS) -> SecretModel | None:
    """Fit to candidates with a column secret, up to `rows` chosen by hash; None if all verdicts are alike.

    Half of them, by hash, teach the weight of the surroundings, the others the forest, so
    that the forest meets weights of strings that the regression has not seen.
    """
    place = F.xxhash64("value", "before", "after")
    sample = labelled.withColumn("place", place).orderBy("place").limit(rows)
    sample = cut_lineage(_described(sample).withColumn("label", F.col("secret").cast("double")).withColumn(
        "half", F.pmod(F.xxhash64("place"), F.lit(2))).select("words", *FORM, "label", "half"))
    if sample.groupBy("half").agg(F.count_distinct("label").alias("n")).where("n = 2").count() < 2:
        return None
    surroundings = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="hashed", numFeatures=1 << 14, binary=True),
        LogisticRegression(featuresCol="hashed", regParam=0.001, maxIter=40)]).fit(sample.where("half = 0"))
    forest = Pipeline(stages=[
        VectorAssembler(inputCols=["around", *FORM], outputCol="features"),
        RandomForestClassifier(numTrees=40, maxDepth=8, featureSubsetStrategy="0.6", seed=1)]).fit(
        _weighed(surroundings, sample.where("half = 1")))
    return SecretModel(surroundings, forest)


def live_secrets(found: DataFrame, model: SecretModel | None, least: float = 0.5) -> DataFrame:
    """The candidates that are live secrets with probability `least` or more; none without a model."""
    if model is None:
        return found.withColumn("chance", F.lit(0.0)).where(F.lit(False))
    return model.probabilities(found).where(F.col("chance") >= least)
