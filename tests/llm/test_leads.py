from pyspark.sql import functions as F

from tidewater.llm import near_duplicates


def test_leads_do_not_grow_with_a_cell(spark):
    cells = spark.range(5_000).select(F.lit(1).alias("shingle"), F.lit(2).alias("class"), F.col("id").alias("node"))
    leads = near_duplicates._leads(cells, 1 / 16)
    assert leads.count() == near_duplicates.MOST_LEADS
