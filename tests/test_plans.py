"""Plan shapes that matter at scale, checked on direct scans of the tables."""

import os
import re

from pyspark.sql import functions as F

from compare import physical_plan
from tidewater.operators.ranking import top_k
from tidewater.operators.text import word_count
from tidewater.plans.orders import province_totals_of, valid_orders


def _tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_order_totals_prune_columns_and_combine_map_side(spark, data_root):
    feed = spark.read.parquet(f"{_tables(data_root)}/order_feed.parquet")
    plan = physical_plan(province_totals_of(valid_orders(feed, keep_exact=True)))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "timestampType" not in schema and "key:" not in schema
    assert "partial_sum" in plan


def test_word_count_combines_before_shuffle_and_top_k_avoids_full_sort(spark, data_root):
    lines = spark.read.parquet(f"{_tables(data_root)}/word_lines.parquet")
    counts = word_count(lines, "line")
    plan = physical_plan(top_k(counts, [F.col("count").desc(), F.col("word")], 3))
    assert "partial_count" in plan
    assert "TakeOrderedAndProject" in plan
