"""Mined negatives against all products, on random vectors."""

import numpy as np
import pytest

from aerovault.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, label int, numbers array<bigint>, rank string"


def plain(rows, positives, negatives):
    rows = [r for r in rows if None not in r[:3]]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    expected = set()
    for anchor, label, numbers, _ in rows:
        if anchor % 10:
            continue
        scored = sorted((-dot(numbers, n), i, l) for i, l, n, _ in rows if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 30 * -minus <= -100 * s[0] <= 90 * -minus]
            expected |= {(anchor, positive, rank, i, -minus, -m) for rank, (m, i, _) in enumerate(near[:negatives], 1)}
    return expected


@pytest.mark.parametrize("anchors_at_once", [4096, 7])
def test_negatives_match_all_products(spark, monkeypatch, anchors_at_once):
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", anchors_at_once)
    draw = np.random.default_rng(6)
    vectors = draw.integers(-40, 60, (400, 19)) + draw.integers(-90, 90, (8, 19))[draw.integers(0, 8, 400)]
    rows = [(i, int(draw.integers(0, 4)), v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [(400, None, rows[0][2], ""), (410, 1, None, ""), (420, 1, [], ""), (430, 2, [5, 5], ""), (440, 9, rows[1][2], ""),
             (None, 1, rows[1][2], ""), (450, 0, [0] * 19, "")]
    rows += [(1000 + i, r[1], r[2], "") for i, r in enumerate(rows[:60]) if i % 10]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hn.mine_negatives(table, table.where("vec_id % 10 = 0"), 3, 4).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == plain(rows, 3, 4)


def test_bounds_hold_at_every_level():
    draw = np.random.default_rng(2)
    a, b = hn.Summaries(draw.integers(-99, 99, (30, 64))), hn.Summaries(draw.integers(-99, 99, (50, 64)))
    exact, widths = a.vectors @ b.vectors.T, []
    for (x, x_rest), (y, y_rest) in zip(a.levels, b.levels):
        assert (np.abs(exact - x @ y.T) <= x_rest @ y_rest.T + 1e-6).all()
        widths.append((x_rest @ y_rest.T).mean())
    assert len(widths) == 3 and widths == sorted(widths, reverse=True)


@pytest.mark.parametrize("most_pairs", [0, 2])
def test_refined_pairs_are_those_of_all_products(monkeypatch, most_pairs):
    monkeypatch.setattr(hn, "MOST_PAIRS", most_pairs)
    draw = np.random.default_rng(3)
    a, b = draw.integers(-99, 99, (30, 64)), draw.integers(-99, 99, (500, 64))
    low, high = draw.integers(0, 90_000, 30), np.full(30, 110_000)
    row, column, score = hn.close_pairs(hn.Summaries(a), hn.Summaries(b), low, high)
    exact = a @ b.T
    expected = np.nonzero((exact >= low[:, None]) & (exact <= high[:, None]))
    assert [row.tolist(), column.tolist()] == [x.tolist() for x in expected] and len(row)
    assert (score == exact[row, column]).all()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, 1, [1, 2], "")], SCHEMA)
    assert hn.mine_negatives(empty, empty).count() == 0
    assert hn.mine_negatives(some, some).count() == 0
    assert hn.mine_negatives(some, empty).count() == 0
