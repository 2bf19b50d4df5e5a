from pyspark.sql import functions as F

from tidewater.llm.lookup import possibly_in


def test_wanted_rows_stay_and_nearly_all_others_go(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"), F.lit("text").alias("a.b"))
    wanted = rows.where("id IS NULL OR id % 100 = 7").select(F.col("id").alias("key"))
    found = possibly_in(rows, "id", wanted.unionByName(wanted), "key")
    assert found.columns == rows.columns
    kept = [row.id for row in found.collect()]
    assert {None, *range(7, 20_000, 100)} <= set(kept) and len(kept) == len(set(kept)) < 250
    assert possibly_in(rows, "id", wanted.where("false"), "key").count() == 0
