"""Toxicity from the words of a text, fair to the groups that it mentions.

A logistic model on the presence of words. Where a labelled text names a group of people,
copies that name another group instead should score the same: the difference is penalised,
so that no group's name itself becomes a sign of toxicity. Stems that a group's name shares
get no weight, since they would carry what its name may not.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerovault.llm.labelled import FIT_ROWS, labelled_sample
from aerovault.llm.words import split_words, steps
from aerovault.session import cut_lineage

# Names of groups of people that are exchanged for each other.
GROUPS = (
    ("women", "men"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "locals", "foreigners"),
)
WORDS = 5_000
STEM = 5
LEAST_TEXTS = 3
PENALTY = 0.02
FAIRNESS = 10.0
TOXIC_FROM = 0.5


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Text number and word number of each different word of each text, and the words, without marks around them.

    The first STEM letters of longer words count as words too, written with a * at the
    end, so that forms of a word that no labelled text holds are known by their stem.
    """
    found = split_words(texts)
    plain = pc.utf8_trim(pc.utf8_lower(found.distinct), characters=string.punctuation)
    stems = pc.binary_join_element_wise(pc.utf8_slice_codeunits(plain, 0, STEM), *(pa.scalar(x, plain.type) for x in ("*", "")))
    stems = pc.if_else(pc.greater(pc.utf8_length(plain), STEM), stems, plain)
    forms = pa.concat_arrays([plain, stems]).dictionary_encode()
    code = forms.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    n = max(1, len(forms.dictionary))
    both = np.unique(np.r_[found.text * n + code[found.code], found.text * n + code[found.code + len(plain)]])
    return both // n, both % n, forms.dictionary


@dataclass
class Toxicity:
    weights: dict[str, float]
    base: float

    def score(self, texts: pa.Array) -> np.ndarray:
        text, code, words = distinct_words(texts)
        weight = np.fromiter((self.weights.get(w, 0.0) for w in words.to_pylist()), float, len(words))
        total = np.bincount(text, weight[code], len(texts)) + self.base
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit(texts: list[list[str]], toxic: np.ndarray, words: list[str], groups=GROUPS,
        penalty: float = PENALTY, fairness: float = FAIRNESS, rounds: int = 300) -> Toxicity:
    """Fit weights of words to labelled texts, each a list of its different words.

    Minimises the mean logistic loss, penalty times the squared weights, and fairness times
    the mean squared change of a text's score over all exchanges of a group name in it.
    """
    if not len(texts) or toxic.all() or not toxic.any():
        return Toxicity({}, 0.0 if not len(texts) else 5.0 if toxic.all() else -5.0)
    number = {w: i for i, w in enumerate(dict.fromkeys([*words, *(w for g in groups for w in g)]))}
    row, column = np.array([(i, number[w]) for i, t in enumerate(texts) for w in t if w in number]).reshape(-1, 2).T
    group_of = {w: g for g in groups for w in g}
    swaps = [(number[w], number[other]) for t in texts for w in t if w in group_of
             for other in group_of[w] if other != w and other not in t]
    old, new = np.array(swaps, int).reshape(-1, 2).T
    w, speed, base = np.zeros(len(number)), np.zeros(len(number)), float(np.log(toxic.mean() / (1 - toxic.mean())))
    base_speed, n = 0.0, len(texts)
    # A word in few texts has a flat slope; dividing by how often it occurs lets its weight move as fast as others.
    often = np.bincount(column, minlength=len(w)) / n / 4 + penalty / n * 10 + 1e-6
    if len(old):
        often += 2 * fairness * (np.bincount(old, minlength=len(w)) + np.bincount(new, minlength=len(w))) / len(old)
    for _ in range(rounds):
        sure = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[column], n) + base, -30, 30)))
        wrong = (sure - toxic) / n
        slope = np.bincount(column, wrong[row], len(w)) + penalty * 10 / n * w
        if len(old):
            change = fairness * (w[old] - w[new]) / len(old)
            slope += np.bincount(old, change, len(w)) - np.bincount(new, change, len(w))
        speed = 0.8 * speed - 0.2 * slope / often
        base_speed = 0.8 * base_speed - 0.2 * wrong.sum()
        w, base = w + speed, base + base_speed
    return Toxicity({word: float(w[i]) for word, i in number.items() if w[i]}, base)


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = FIT_ROWS, words: int = WORDS,
          groups=GROUPS, key: str = "doc_id", text: str = "text") -> Toxicity:
    """Fit to at most `rows` labelled documents and the `words` words whose presence tells most."""
    sample = labelled_sample(docs, labels, label, rows, key, text)
    sample = cut_lineage(sample.select(_words("text").alias("words"), "label"))
    names = [w for g in groups for w in g]
    counts = sample.select(F.explode("words").alias("word"), "label").where(
        ~F.col("word").isin([w[:STEM] + "*" for w in names])).groupBy("word").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("n")).where(f"n >= {LEAST_TEXTS}")
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    surprise = (F.col("toxic") - F.col("n") * F.lit(share)) / F.sqrt(F.col("n") * F.lit(share * (1 - share) + 1e-9))
    telling = [r.word for r in counts.orderBy(F.desc(F.abs(surprise)), "word").limit(words).collect()]
    known = F.lit(telling + names)
    found = sample.select(F.array_intersect("words", known).alias("words"), "label").toArrow()
    return fit(found["words"].to_pylist(), found["label"].to_numpy() == 1, telling, groups)


def _words(text: str):
    @F.arrow_udf("array<string>")
    def compute(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = []
            for step in steps(column):
                row, code, words = distinct_words(step)
                offsets = np.searchsorted(row, np.arange(len(step) + 1)).astype(np.int32)
                found.append(pa.ListArray.from_arrays(pa.array(offsets), words.take(pa.array(code)).cast(pa.string())))
            yield pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.string()))

    return compute(F.col(text))


def add_scores(docs: DataFrame, model: Toxicity, text: str = "text") -> DataFrame:
    """Add score (0 to 1) and predicted (1 from TOXIC_FROM on); columns of these names are replaced.

    A null text counts as empty.
    """

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(np.concatenate([model.score(step) for step in steps(column)] or [np.zeros(0)]))

    return docs.withColumn("score", score(F.col(text))).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
