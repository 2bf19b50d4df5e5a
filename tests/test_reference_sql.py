"""Each job against its reference SQL (DuckDB) on the small and the odd tables."""

import os

import pytest

from compare import diff, duck, duck_rows, spark_rows
from tidewater.plans import  orders, ratings, text


def test_rating_stats_match_top_rated(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    stats = ratings.movie_rating_stats(spark, tables, min_count=30)
    top = ratings.top_rated_movies(spark, tables, min_count=30, k=10_000)
    assert spark_rows(stats) == spark_rows(top)
    want = duck_rows(duck(tables), ratings.MOVIE_RATING_STATS_ORACLE_SQL.replace("> 1000", "> 30"))
    assert spark_rows(stats) == want


def test_tree_fold_equals_plain_fold(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    plain = orders.order_amount_total(spark, tables).first().total_amount
    tree = orders.order_amount_total(spark, tables, tree_fan_in=16).first().total_amount
    assert plain == tree


def test_word_count_folder_ends_with_run_millis(spark, data_root):
    import re

    from tidewater.session import new_run_dir
    folder = new_run_dir(spark, "word-count")
    assert re.search(r"-[0-9]{13}$", folder)
    text.word_count_job(spark, os.path.join(data_root, "sf0.001"), out_dir=folder)
    assert spark.read.text(folder).first().value.startswith("(")
