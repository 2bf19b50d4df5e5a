"""Operators against brute-force versions on small hand-built tables (made up for the tests)."""

import random

import numpy as np
import pytest

from compare import physical_plan

from pyspark.sql import functions as F

from tidewater.operators.importance import long_run_shares
from tidewater.operators.ranking import group_top_n, group_top_n_list, top_k
from tidewater.operators.aggregates import fold_sum, fold_sum_tree


def _best_range(point, ranges):
    hits = [r for r in ranges if r[1] <= point <= r[2]]
    if not hits:
        return None
    return min(hits, key=lambda r: (-r[1], r[2], r[0]))[0]


def test_group_top_n_ties_take_separate_places(spark):
    rows = [("a", 5), ("a", 5), ("a", 5), ("a", 4), ("b", 1), ("c", 3), ("c", 9)]
    df = spark.createDataFrame(rows, "k string, v int")
    ranked = group_top_n(df, ["k"], [F.col("v").desc()], 3)
    got = sorted((r.k, r.rank, r.v) for r in ranked.collect())
    assert got == [("a", 1, 5), ("a", 2, 5), ("a", 3, 5), ("b", 1, 1), ("c", 1, 9), ("c", 2, 3)]
    lists = {r.k: r.top for r in group_top_n_list(df, "k", "v", 3, "top").collect()}
    assert lists == {"a": [5, 5, 5], "b": [1], "c": [9, 3]}
    assert "WindowGroupLimit" in physical_plan(ranked)


def test_top_k_orders_and_limits(spark):
    df = spark.createDataFrame([("x", 2), ("b", 3), ("a", 3), ("z", 1)], "w string, c long")
    got = [tuple(r) for r in top_k(df, [F.col("c").desc(), F.col("w")], 3).collect()]
    assert got == [("a", 3), ("b", 3), ("x", 2)]


def test_folds_agree_and_empty_gives_zero(spark):
    df = spark.range(1, 11).withColumnRenamed("id", "v").repartition(6)
    assert fold_sum(df, F.col("v"), "s").first().s == 55
    assert fold_sum_tree(df, F.col("v"), "s").first().s == 55
    empty = df.where("v < 0")
    assert fold_sum(empty, F.col("v"), "s").first().s == 0


def test_long_run_shares_equal_the_solved_equations(spark):
    # A page that leads to itself, one without links, one that nothing leads to.
    links = [("a", "b", 3), ("a", "a", 1), ("b", "c", 2), ("b", "a", 5), ("d", "b", 1), ("e", "e", 4)]
    names = "abcdef"
    step = np.zeros((6, 6))
    for source, target, weight in links:
        step[names.index(source), names.index(target)] = weight
    total = step.sum(1, keepdims=True)
    step = np.where(total > 0, 0.85 * step / np.maximum(total, 1) + 0.15 / 6, 1 / 6)
    exact = np.linalg.lstsq(np.vstack([step.T - np.eye(6), np.ones(6)]), [0] * 6 + [1], rcond=None)[0]
    nodes = spark.createDataFrame([(name,) for name in names], "node string")
    found = long_run_shares(nodes, spark.createDataFrame(links, "source string, target string, weight long"))
    shares = {r.node: r.share for r in found.collect()}
    assert [shares[name] for name in names] == pytest.approx(exact.tolist(), rel=2e-4)
    assert sum(shares.values()) == pytest.approx(1)
    assert long_run_shares(nodes.where("false"), spark.createDataFrame([], "source string, target string, weight long")).count() == 0
