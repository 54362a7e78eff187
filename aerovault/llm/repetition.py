"""Quality rules on repeated word sequences, found with a suffix array of each text.

Null and empty texts have no words and fail the shortest-length rule. A column of the
input that has the name of an added column is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerovault.llm.own_columns import set_aside
from aerovault.llm.words import split_words, steps

MIN_WORDS = 50
MAX_REPEAT_WORDS_PERCENT = 50
# A repeat counts from this many words; shorter ones are common phrases.
MIN_REPEAT = 8
# Words in long repeats are in repeated three-word windows too, so only a share clearly below theirs rejects more texts.
MAX_COVERED = 0.3
MAX_LONGEST = 200

PROFILE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat")


def longest_repeats(text: np.ndarray, code: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest sequence from it that its text holds again elsewhere.

    text and code give each word's text number (ascending) and word code. The suffixes
    of every text are sorted by prefix doubling; only those that still share a prefix
    with another are sorted again. The longest common prefix with a neighbour in this
    order is the length sought.
    """
    n = len(code)
    if n == 0:
        return np.zeros(0, np.int64)
    stop = np.searchsorted(text, text, "right")
    key = text * (int(code.max()) + 1) + code
    rank = np.zeros(n, np.int64)
    active, group = np.arange(n), np.zeros(n, np.int64)
    levels, width = [], 0
    while len(active):
        if width:
            ahead = active + width
            follow = np.where(ahead < stop[active], rank[np.minimum(ahead, n - 1)] + 1, 0)
            group = rank[active]
            key = group * (n + 1) + follow
        order = np.argsort(key)
        active, group, key = active[order], group[order], key[order]
        new_key = np.r_[True, key[1:] != key[:-1]]
        new_group = np.r_[True, group[1:] != group[:-1]]
        at = np.arange(len(key))
        key_start = np.maximum.accumulate(np.where(new_key, at, 0))
        group_start = np.maximum.accumulate(np.where(new_group, at, 0))
        rank[active] = group + key_start - group_start
        levels.append(rank.astype(np.int32))
        alone = new_key & np.r_[new_key[1:], True]
        active, key = active[~alone], key[~alone]
        width = 2 * width or 1
    suffix = np.empty(n, np.int64)
    suffix[rank] = np.arange(n)
    a, b = suffix[:-1], suffix[1:]
    near = np.flatnonzero(levels[0][a] == levels[0][b])
    a, b = a[near], b[near]
    common = np.zeros(len(near), np.int64)
    for power in range(len(levels) - 1, -1, -1):
        i, j = a + common, b + common
        inside = (i < stop[a]) & (j < stop[b])
        same = inside & (levels[power][np.minimum(i, n - 1)] == levels[power][np.minimum(j, n - 1)])
        common += same * (1 << power)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def covered_words(longest: np.ndarray, text: np.ndarray, n_texts: int, at_least: int, exact: bool = False) -> np.ndarray:
    """Words of each text inside the union of its repeats; with exact, inside repeats of just that length."""
    start = np.flatnonzero(longest >= at_least)
    edge = np.zeros(len(longest) + 1, np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + (at_least if exact else longest[start]), -1)
    return np.bincount(text[np.cumsum(edge[:-1]) > 0], minlength=n_texts).astype(np.int64)


def duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    lines = pc.split_pattern(texts, "\n")
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    coded = lines.flatten().dictionary_encode()
    code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    filled = pc.not_equal(pc.ascii_trim_whitespace(coded.dictionary), "").to_numpy(zero_copy_only=False)[code]
    text, code = text[filled], code[filled]
    first = np.unique(text * (len(coded.dictionary) + 1) + code, return_index=True)[1]
    return np.bincount(text, minlength=len(texts)) - np.bincount(text[first], minlength=len(texts))


def profile(texts: pa.Array, min_repeat: int = MIN_REPEAT) -> dict[str, np.ndarray]:
    """The figures in PROFILE for every text of an Arrow column without nulls."""
    words = split_words(texts)
    longest = longest_repeats(words.text, words.code)
    chars = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False)
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, words.text, longest)
    return {
        "n_words": words.counts,
        "word_chars": np.bincount(words.text, chars[words.code], len(texts)).astype(np.int64),
        "n_symbols": pc.count_substring_regex(texts, "[#*$%&|<>]").to_numpy(zero_copy_only=False).astype(np.int64),
        "n_dup_lines": duplicate_lines(texts).astype(np.int64),
        "n_repeat_words": covered_words(longest, words.text, len(texts), 3, exact=True),
        "covered_words": covered_words(longest, words.text, len(texts), min_repeat),
        "longest_repeat": most,
    }


def repetition_profile(text, min_repeat: int = MIN_REPEAT):
    """A struct column with the figures in PROFILE."""

    @F.arrow_udf(", ".join(f"{name} bigint" for name in PROFILE))
    def measure(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [profile(step, min_repeat) for step in steps(column)]
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate([x[name] for x in found] or [np.zeros(0, np.int64)])) for name in PROFILE],
                names=list(PROFILE))

    return measure(text)


def apply_rules(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS,
                max_repeat_words_percent: int = MAX_REPEAT_WORDS_PERCENT, min_repeat: int = MIN_REPEAT,
                max_covered: float = MAX_COVERED, max_longest: int = MAX_LONGEST) -> DataFrame:
    """Add the figures in PROFILE, base_failed and kept to every document.

    base_failed: fewer than min_words words, or more than max_repeat_words_percent of
    them in three-word windows that occur again. kept: not base_failed, at most
    max_covered of the words inside repeats of min_repeat words or more, and no repeat
    longer than max_longest words.
    """
    measured = docs.withColumn("_profile", repetition_profile(F.col(text), min_repeat))
    measured = measured.withColumns({name: F.col("_profile")[name] for name in PROFILE}).drop("_profile")
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_words_percent * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("covered_words") <= max_covered * F.col("n_words"))
        & (F.col("longest_repeat") <= max_longest))


def keep_good(docs: DataFrame, text: str = "text", **rules) -> DataFrame:
    """The documents that the rules keep, with their own columns and values."""
    rows, own = set_aside(docs, text)
    return apply_rules(rows, text, **rules).where("kept").select(own)
