"""Mix sources to target weights by systematic sampling.

Each source gets a target in words from its weight. A document's expected
copies are its source's target over its source's size. Summing them along the
source and adding one random offset, a copy is taken whenever the running sum
crosses a whole number. The number of copies is then right to within one, and
running through the documents by size keeps the words near the target too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.ranks import ranked
from tidewater.llm.words import split_words

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in code-point order, null last, take ``weights`` in turn and split
    ``share`` of all words by them. No target exceeds ``most`` times its
    source; what is over goes to the others by weight. Filling sources in order
    of ``cap / weight``, the level at which the rest share evenly is greatest
    just when the last capped source is full, so the level is a maximum over
    running sums. The windows see one row for each source, not documents.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    listed = sources.withColumn("_turn", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("_turn") % len(weights) + 1).cast("int"))
    capped = listed.withColumn("_weight", weight).withColumn("_cap", (F.col("source_size") * most).cast("double"))
    everything = Window.partitionBy()
    by_fill = Window.orderBy(F.col("_cap") / F.col("_weight"), "_turn")
    filled = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    to_go = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_cap").over(filled), F.lit(0.0)))
             / F.sum("_weight").over(to_go))
    return (capped.withColumn("_level", level)
            .withColumn("target", F.least("_cap", F.col("_weight") * F.max("_level").over(everything)))
            .select("source", "source_size", "target"))


def mix(docs: DataFrame, key: str = "doc_id", seed: int = 7, **shares) -> DataFrame:
    """``docs`` (with ``source`` and ``size`` in words) plus ``source_size``,
    ``target`` and ``copies``.

    Documents of no words take copies like any other. The offset of a source
    comes from ``seed`` and its name, and documents are ordered by size class,
    then by hash, so that reruns agree. Rows equal in key and size are
    interchangeable. Null sources form one source.
    """
    targets = source_targets(docs, **shares).select(
        F.col("source").alias("_source"), "source_size", "target")
    classed = docs.withColumn("_class", F.floor(F.log2(F.col("size") + F.lit(1.0)) * 8).cast("int"))
    placed = (ranked(classed, ["source"], ["_class"], ["size", key], "_rank")
              .join(targets, F.col("source").eqNullSafe(F.col("_source"))))
    each = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 32)) / F.lit(float(1 << 32))
    crossed = F.floor((F.col("_rank") + 1) * each + offset) - F.floor(F.col("_rank") * each + offset)
    return placed.withColumn("copies", crossed.cast("long")).drop("_source", "_class", "_rank")


def sized(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``size``, the number of words of ``text``; null has none."""
    return docs.withColumn("size", F.size(split_words(F.col(text))).cast("long"))


def take_copies(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                **shares) -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as the mix takes it, in the same columns."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    body = F.col("row").getField(text)
    sizes = rows.select("row", F.col("row").getField(key).alias("_key"), F.col("row").getField(source).alias("source"),
                        F.size(split_words(body)).cast("long").alias("size"))
    taken = mix(sizes, "_key", **shares).where("copies > 0")
    return (taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .select(*[F.col("row").getField(c).alias(c) for c in docs.columns]))
