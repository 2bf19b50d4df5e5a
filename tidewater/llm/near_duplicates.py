"""Link texts whose shingle sets have a high Jaccard similarity, and group linked texts.

Texts with equal sets count once. Shingles are ordered rare first (those found
often last, and among the others long ones first, since common words are
short), and only
the first few of each set, its prefix, can tell linked sets apart: two sets
over the limit share a prefix shingle. Sets that share one and have similar
sizes meet in a cell. Length, position and a bit sketch that shows how many shingles
differ at least rule out most pairs where they meet, and each pair left is compared once.

Groups are wanted, not pairs, so a cell first compares its members with one of
them, then with a few. Only cells that still hold several groups compare all members
across groups. That finds every group without comparing all pairs in a large set of copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.lookup import possibly_in
from tidewater.llm.shingles import shingle_runs, shingle_set
from tidewater.llm.storage import scratch, stored
from tidewater.llm.worker import portions
from tidewater.operators.ranking import group_top_n

# A shingle is frequent when it makes up at least one part in so many of all shingles.
FREQUENT_SHARE = 1 << 19
# Each set keeps, for so many classes of hashes, whether it has an odd number of shingles there.
PARITIES = 512
# Ranges of hash values for which sets keep counts, up to 255 in each; these tell long texts apart.
SPREAD = 64
# The part of all sets that lead their cells in each turn; 0 stands for one set of each cell.
LEADING = (0, 1 / 16, 1)
# Of the sets that lead in a turn, a cell takes so many at most, so that pairs grow no faster than cells. The last turn takes all.
MOST_LEADS = 16


def frequent_shingles(docs: DataFrame, text: str, size: int, share: int = FREQUENT_SHARE) -> tuple:
    """Sorted hashes and counts of the shingles that make up at least ``1 / share`` of
    all: at most ``share`` of them, whatever the corpus. Tasks report only those
    frequent in their part. The counts order shingles; they don't affect results."""
    def count(batches):
        keys, counts, total = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
        waiting: list[np.ndarray] = []

        def add_up():
            new, n = np.unique(np.concatenate([keys[:0], *waiting]), return_counts=True)
            waiting.clear()
            merged, back = np.unique(np.concatenate([keys, new]), return_inverse=True)
            return merged, np.bincount(back, np.concatenate([counts, n]), len(merged)).astype(np.int64)

        for batch in portions(batches):
            waiting.extend(shingle_set(body, size) for body in batch.column(0).to_pylist())
            if sum(map(len, waiting)) > share:
                total += sum(map(len, waiting))
                keys, counts = add_up()
                if len(keys) > 2 * share:
                    keys, counts = keys[counts * share >= total], counts[counts * share >= total]
        total += sum(map(len, waiting))
        keys, counts = add_up()
        often = counts * share >= total if total > share else counts > 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *keys[often].view(np.int64).tolist()], pa.int64()),
             pa.array([total, *counts[often].tolist()], pa.int64())], ["shingle", "n"])

    sums = stored(docs.select(text).mapInArrow(count, "shingle long, n long")
                  .groupBy("shingle").agg(F.sum("n").alias("n")))
    total = (sums.where("shingle IS NULL").first() or [0, 0])[1]
    often = sums.where(F.col("shingle").isNotNull() & (F.col("n") * share >= total)).toArrow()
    keys = often.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], often.column("n").to_numpy()[order]


def _node(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))


def described(docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """``docs`` plus a struct ``_set``: ``node`` (64-bit hash of the shingle set, null without
    words), ``n`` (its size), ``parities`` (bits that say in which classes of hashes it
    has an odd number of shingles), ``spread`` (how many lie in each range of hashes) and
    ``prefix`` (its rarest shingles)."""
    ordering = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, text, size))

    def describe(batches):
        keys, counts = ordering.value
        for batch in portions(batches):
            nodes, sizes, parities, spreads, prefixes = [], [], [], [], []
            for body in batch.column(batch.schema.get_field_index(text)).to_pylist():
                runs, lengths = shingle_runs(body, size)
                found, first = np.unique(runs, return_index=True)
                n = len(found)
                nodes.append(_node(found) if n else None)
                sizes.append(n)
                counts_by_class = np.bincount((found % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES)
                parities.append(np.packbits(counts_by_class % 2 == 1).view(np.int64))
                ranges = np.bincount((found >> np.uint64(58)).astype(np.int64), minlength=SPREAD)
                spreads.append(np.minimum(ranges, 255).astype(np.uint8).tobytes())
                frequency = np.zeros(n, np.int64)
                if len(keys) and n:
                    at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                    frequency = np.where(keys[at] == found, counts[at], 0)
                most = n - -(-percent * n // 100) + 1 if n else 0
                prefixes.append(found[np.lexsort((found, -lengths[first], frequency))[:most]].view(np.int64))
            added = pa.StructArray.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()), pa.array(parities, pa.list_(pa.int64())),
                 pa.array(spreads, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))],
                ["node", "n", "parities", "spread", "prefix"])
            yield pa.RecordBatch.from_arrays([*batch.columns, added], [*batch.schema.names, "_set"])

    kind = "struct<node:bigint,n:int,parities:array<bigint>,spread:binary,prefix:array<bigint>>"
    schema = docs.withColumn("_set", F.lit(None).cast(kind)).schema
    return docs.mapInArrow(describe, schema)


def _similar_sizes(percent: int) -> Column:
    return 100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n")


def _position_allows(percent: int) -> Column:
    """Whether what follows the shared shingle in both sets can still make them similar."""
    most = F.least(F.col("n") - F.col("at"), F.col("other_n") - F.col("other_at"))
    return (100 + percent) * most >= percent * (F.col("n") + F.col("other_n"))


def _differences_allow(percent: int) -> Column:
    """Whether few enough shingles differ. Each class whose parity differs between two
    sets holds at least one shingle that only one of them has."""
    differ = sum(F.bit_count(F.col("parities")[i].bitwiseXOR(F.col("other_parities")[i])) for i in range(PARITIES // 64))
    return (100 + percent) * differ <= (100 - percent) * (F.col("n") + F.col("other_n"))


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The distinct ``a, b`` of ``pairs`` whose sets are spread alike. Sets differ by at
    least the differences of their counts in each range of hashes."""
    def alike(batches):
        for batch in batches:
            n = batch.column("n").to_numpy().astype(np.int64) + batch.column("other_n").to_numpy()
            one, two = (np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint8).reshape(-1, SPREAD)
                        .astype(np.int16) for name in ("spread", "other_spread"))
            apart = np.abs(one - two).sum(1)
            keep = pa.array((100 + percent) * (n - apart) >= 2 * percent * n)
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(keep), batch.column("b").filter(keep)], ["a", "b"])

    left = sets.select(F.col("node").alias("a"), "n", "spread")
    right = sets.select(F.col("node").alias("b"), F.col("n").alias("other_n"), F.col("spread").alias("other_spread"))
    return stored(pairs.distinct().join(left, "a").join(right, "b").mapInArrow(alike, "a long, b long"))


def _verified(pairs: DataFrame, sources: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``a, b`` of ``pairs`` whose sets are similar enough, made again from their texts."""
    def pack(batches):
        squeeze = zstandard.ZstdCompressor(level=3)
        for batch in portions(batches):
            # Rows with equal keys may hold other texts: keep those that give the set in question.
            rows = [(node, squeeze.compress(body.encode())) for node, body in
                    zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if _node(shingle_set(body, size)) == node]
            yield pa.RecordBatch.from_arrays([pa.array([node for node, _ in rows], pa.int64()),
                                              pa.array([body for _, body in rows], pa.binary())], ["node", "packed"])

    def compare(batches):
        expand = zstandard.ZstdDecompressor()
        for batch in portions(batches):
            keep = []
            for packed in zip(batch.column("one").to_pylist(), batch.column("two").to_pylist()):
                one, two = (shingle_set(expand.decompress(body).decode(), size) for body in packed)
                shared = len(np.intersect1d(one, two, assume_unique=True))
                keep.append((100 + percent) * shared >= percent * (len(one) + len(two)))
            keep = pa.array(keep, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(keep), batch.column("b").filter(keep)], ["a", "b"])

    nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    wanted = stored(sources.join(nodes, "node"))
    found = stored(possibly_in(docs.where("_text IS NOT NULL"), "_id", wanted, "_key").join(wanted, F.col("_id").eqNullSafe(F.col("_key")))
                   .select("node", "_text").mapInArrow(pack, "node long, packed binary").dropDuplicates(["node"]))
    one = found.select(F.col("node").alias("a"), F.col("packed").alias("one"))
    two = found.select(F.col("node").alias("b"), F.col("packed").alias("two"))
    return stored(pairs.join(one, "a").join(two, "b").mapInArrow(compare, "a long, b long"))


def link_groups(docs: DataFrame, described_docs: DataFrame, key: str, text: str, size: int,
                percent: int) -> DataFrame:
    """``node, component`` for the shingle sets that are linked with another one."""
    rows = described_docs.where("_set.n > 0").select(F.col(key).alias("_key"), "_set.*")
    sets = rows.select("node", "n", "spread").distinct()
    parities = rows.select("node", "parities").distinct()
    sources = rows.groupBy("node").agg(F.min("_key").alias("_key"))
    # Copies give the same postings; they are added up before anything is shuffled.
    postings = (rows.select("node", "n", F.posexplode("prefix").alias("at", "shingle")))
    shared = (postings.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low <> high").select("shingle"))
    # Sets of similar size lie in the same size class or in neighbouring ones.
    size_class = F.floor(F.log(F.col("n").cast("double")) / F.lit(-np.log(percent / 100)) + F.lit(1e-9)).cast("int")
    cells = stored(postings.join(shared, "shingle").distinct()
                   .withColumn("class", F.explode(F.array(size_class, size_class + 1)))
                   .withColumn("own", F.col("class") == size_class))
    # Two sets of one size class share two cells and meet in the one of their own class.
    allowed = (F.col("own") | F.col("other_own")) & _similar_sizes(percent) & _position_allows(percent)
    allowed &= _differences_allow(percent)
    texts = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    open_cells = stored(_mixed(cells.withColumn("component", F.col("node"))).join(parities, "node"))
    links = None
    for part in LEADING:
        leads = (open_cells if part == 1 else _leads(open_cells, part)).select(
            "shingle", "class", F.col("node").alias("other"),
            *[F.col(c).alias(f"other_{c}") for c in ("n", "at", "own", "parities", "component")])
        # When all lead, each pair would come up twice.
        apart = F.col("component") < F.col("other_component") if part == 1 else F.col("component") != F.col("other_component")
        pairs = (open_cells.join(leads, ["shingle", "class"]).where(apart & allowed)
                 .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")))
        found = _verified(_plausible(pairs, sets, percent), sources, texts, size, percent)
        links = found if links is None else links.unionByName(found)
        groups = stored(components(links))
        if part < 1:
            open_cells = stored(_mixed(open_cells.drop("component").join(groups, "node", "left")
                                       .withColumn("component", F.coalesce("component", "node"))))
    return groups


def _leads(cells: DataFrame, part: float) -> DataFrame:
    """The first row of each cell in an order by hash, or the first ``MOST_LEADS`` that lie in that part of all sets."""
    order = F.xxhash64("node")
    if part:
        sample = cells.where(order < int(-(1 << 63) + part * (1 << 64)))
        return group_top_n(sample, ["shingle", "class"], [order], MOST_LEADS)
    row = ("node", "n", "at", "own", "parities", "component")
    return (cells.groupBy("shingle", "class").agg(F.min(F.struct(order.alias("order"), *row)).alias("lead"))
            .select("shingle", "class", *[F.col(f"lead.{c}").alias(c) for c in row]))


def _mixed(cells: DataFrame) -> DataFrame:
    """The rows of cells that hold more than one component, and a set of the cell's own size
    class: others meet elsewhere."""
    mixed = (cells.groupBy("shingle", "class")
             .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.bool_or("own").alias("met"))
             .where("low <> high AND met").select("shingle", "class"))
    return cells.join(mixed, ["shingle", "class"])


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                          percent: int = 80) -> DataFrame:
    """``key, n_shingles, component_id`` for each row: the number of distinct shingles of
    ``size`` words, and the least key among the documents reachable over links of
    at least ``percent`` per cent similarity. Texts without words are alone."""
    docs = docs.select(key, text)
    found = stored(described(docs, text, size, percent).drop(text))
    linked = link_groups(docs, found, key, text, size, percent)
    rows = (found.select(key, F.col("_set.n").cast("long").alias("n_shingles"), F.col("_set.node").alias("node"))
            .join(linked, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = rows.where("component IS NOT NULL").groupBy("component").agg(F.min(key).alias("component_id"))
    return (rows.join(least, "component", "left")
            .select(key, "n_shingles", F.when(F.col("component").isNull(), F.col(key))
                    .otherwise(F.col("component_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                     percent: int = 80) -> DataFrame:
    """``docs`` with only the row of least key from each group of near duplicates.
    Rows without words all stay."""
    with scratch(docs.sparkSession):
        groups = near_duplicate_groups(docs, key, text, size, percent)
        firsts = groups.where(F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key).alias("first")).distinct()
        firsts = stored(firsts, lasting=True)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return (rows.join(firsts, F.col("row").getField(key).eqNullSafe(F.col("first")), "left_semi")
            .select(*[F.col("row").getField(c).alias(c) for c in docs.columns]))
