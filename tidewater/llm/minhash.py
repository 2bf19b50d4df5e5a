"""Find near-duplicate texts by MinHash sketches that fill every place.

A sketch has a fixed number of places. In each round every shingle falls into one place,
by a hash that changes with the round, and a place keeps the least value of the first round
that reaches it. Short texts need many rounds and long ones one, and a last set of
rounds visits the places in turn, so that none stays empty. Two sketches agree in about
as many places as their texts share shingles.

Sketches are cut into bands. Texts that agree in a whole band meet there, and every
pair that meets is confirmed on the full sets. A link of 80 per cent is missed with a
probability of about one in ten million.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.lookup import possibly_in
from tidewater.llm.shingles import shingle_set
from tidewater.llm.storage import stored
from tidewater.llm.worker import portions

BANDS, BAND_PLACES = 40, 5
PLACES = BANDS * BAND_PLACES
# Sketches whose share of equal places is so far below the limit belong to texts below it: six standard deviations.
SPARE = 6 * (0.25 / PLACES) ** 0.5

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_MIX_TOO = np.uint64(0x94D049BB133111EB)
_VALUE_BITS = 40

# A block of sets that meets another one in a task has about so many shingles; each set weighs some more.
_BLOCK_SHINGLES, _ROW_SHINGLES = 500_000, 500


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One value for each place, from the distinct hashes of a text's shingles (at least one)."""
    filled = np.full(PLACES, np.iinfo(np.uint64).max, np.uint64)
    # So many random falls leave a place empty once in a thousand texts; one more turn then follows.
    turn = int(PLACES * (np.log(PLACES) + 7) / len(shingles)) + 1
    first = 0
    while first < 2 * PLACES and filled.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(first, min(first + turn, 2 * PLACES), dtype=np.uint64)
        mixed = shingles ^ ((rounds + np.uint64(1)) * _ODD)[:, None]
        mixed = (mixed ^ mixed >> np.uint64(30)) * _MIX
        mixed = (mixed ^ mixed >> np.uint64(27)) * _MIX_TOO
        mixed ^= mixed >> np.uint64(31)
        place = (mixed >> np.uint64(40)) * np.uint64(PLACES) >> np.uint64(24)
        # In the last rounds all shingles go to the place whose turn it is.
        late = rounds >= PLACES
        place[late] = (rounds[late] - np.uint64(PLACES))[:, None]
        values = (rounds << np.uint64(_VALUE_BITS))[:, None] | mixed & np.uint64((1 << _VALUE_BITS) - 1)
        np.minimum.at(filled, place.ravel().astype(np.int64), values.ravel())
        first += turn
    return filled


def described(docs: DataFrame, text: str, size: int) -> DataFrame:
    """``docs`` plus a struct ``_set`` of ``node`` (64-bit hash of the shingle set, null without words), ``n``
    (its size), ``bands`` (a hash for each band) and ``places`` (one byte of each sketch value)."""
    def describe(batches):
        for batch in portions(batches):
            nodes, sizes, bands, places = [], [], [], []
            for body in batch.column(batch.schema.get_field_index(text)).to_pylist():
                found = shingle_set(body, size)
                sizes.append(len(found))
                if not len(found):
                    nodes.append(None), bands.append(None), places.append(None)
                    continue
                values = sketch(found)
                nodes.append(int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).view(np.int64)))
                parts = values.reshape(BANDS, BAND_PLACES)
                bands.append([xxhash.xxh3_64_intdigest(part.tobytes(), k) - (1 << 63) for k, part in enumerate(parts)])
                places.append((values & np.uint64(255)).astype(np.uint8).tobytes())
            added = pa.StructArray.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(places, pa.binary())], ["node", "n", "bands", "places"])
            yield pa.RecordBatch.from_arrays([*batch.columns, added], [*batch.schema.names, "_set"])

    kind = "struct<node:bigint,n:bigint,bands:array<bigint>,places:binary>"
    return docs.mapInArrow(describe, docs.withColumn("_set", F.lit(None).cast(kind)).schema)


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``a, b`` of ``pairs`` whose sizes and sketches allow so high a similarity."""
    least = (percent / 100 - SPARE) * PLACES

    def alike(batches):
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint8).reshape(-1, PLACES)
                        for name in ("places", "other_places"))
            keep = pa.array((one == two).sum(1) >= least)
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(keep), batch.column("b").filter(keep)], ["a", "b"])

    left = sets.select(F.col("node").alias("a"), "n", "places")
    right = sets.select(F.col("node").alias("b"), F.col("n").alias("other_n"), F.col("places").alias("other_places"))
    near = pairs.join(left, "a").join(right, "b").where(
        100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n"))
    return stored(near.mapInArrow(alike, "a long, b long"))


def _texts_of(nodes: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """``node, text`` for the distinct ``nodes``; ``sets`` says which row of ``texts`` holds each one's text."""
    wanted = stored(sets.select("node", "row").join(nodes, "node"))
    return possibly_in(texts, "row", wanted, "row").join(wanted, "row").select("node", "text")


def _confirmed(pairs: DataFrame, sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``a, b`` of ``pairs`` whose full shingle sets are similar enough."""
    def compare(batches):
        held, known = None, None
        for batch in portions(batches, 64):
            keep = []
            for a, one, two in zip(*(batch.column(name).to_pylist() for name in ("a", "one", "two"))):
                if a != held:
                    held, known = a, shingle_set(one, size)
                other = shingle_set(two, size)
                shared = len(np.intersect1d(known, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(known) + len(other) - shared))
            keep = pa.array(keep, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(keep), batch.column("b").filter(keep)], ["a", "b"])

    nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    wanted = stored(_texts_of(nodes, sets, texts))
    one = wanted.select(F.col("node").alias("a"), F.col("text").alias("one"))
    two = wanted.select(F.col("node").alias("b"), F.col("text").alias("two"))
    return stored(pairs.join(one, "a").join(two, "b").mapInArrow(compare, "a long, b long"))


def _mixed(members: DataFrame) -> DataFrame:
    """The rows of bands that still hold more than one component."""
    mixed = (members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").select("band"))
    return members.join(mixed, "band")


def _linked_across(members: DataFrame, sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The links ``a, b`` between different components of the bands in ``members``, from full sets.

    The rows of a band are dealt into blocks of bounded size, and each two blocks meet in one
    task. There, each set outside the largest component is held against all others at once, and
    only links leave the task.
    Sets that share several bands are linked in the first of them.
    """
    def list_shingles(batches):
        for batch in portions(batches):
            found = [shingle_set(text, size).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.binary())], ["node", "shingles"])

    def compare(cell: pa.Table) -> pa.Table:
        block, component, node = (cell.column(name).to_numpy() for name in ("block", "component", "node"))
        names, rows = np.unique(component, return_counts=True)
        largest = component == names[rows.argmax()]
        ahead = np.flatnonzero(~largest)
        wanted = (component[ahead, None] != component) & (largest | (np.arange(len(node)) > ahead[:, None]))
        if cell.column("low")[0] != cell.column("high")[0]:
            wanted &= block[ahead, None] != block
        bands = cell.column("bands").combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        for k in range(int(np.argmax(bands[0] == cell.column("band")[0].as_py()))):
            wanted &= bands[ahead, k, None] != bands[:, k]
        found = [np.frombuffer(value, np.uint64) for value in cell.column("shingles").to_pylist()]
        n = np.array([len(s) for s in found])
        wanted &= 100 * np.minimum(n[ahead, None], n) >= percent * np.maximum(n[ahead, None], n)
        starts = np.cumsum(n) - n
        place = np.unique(np.concatenate(found), return_inverse=True)[1]
        marked = np.zeros(place.max() + 1, np.uint8)
        one, two = [node[:0]], [node[:0]]
        for row, others in zip(ahead, wanted):
            if others.any():
                own = place[starts[row]:starts[row] + n[row]]
                marked[own] = 1
                shared = np.add.reduceat(marked[place], starts, dtype=np.int64)
                marked[own] = 0
                linked = node[others & (100 * shared >= percent * (n[row] + n - shared))]
                one.append(np.full(len(linked), node[row]))
                two.append(linked)
        return pa.table({"a": np.concatenate(one), "b": np.concatenate(two)})

    weighed = members.join(sets.select("node", "n"), "node")
    blocks = weighed.groupBy("band").agg(
        F.ceil(F.sum(F.col("n") + _ROW_SHINGLES) / _BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = (members.join(blocks, "band").withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("band", "node", "component", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))
    nodes = members.select("node").distinct()
    shingles = stored(_texts_of(nodes, sets, texts)
                      .mapInArrow(list_shingles, "node long, shingles binary").join(sets.select("node", "bands"), "node"))
    # A stated number of tasks: few bytes can mean much to compare.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = dealt.join(shingles, "node").repartition(tasks, "band", "low", "high")
    return stored(cells.groupBy("band", "low", "high").applyInArrow(compare, "a long, b long"))


def linked_sets(sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``node, component`` for the sets that are linked with another one. ``sets`` names for each the
    ``row`` of ``texts`` that holds its text.

    In each band, all sets are first compared with the same one of them. Most bands hold
    copies of one text, and are done then. Where several components are left, a sample of
    the sets is compared with all others, and in the end every set across components.
    """
    members = sets.select("node", F.explode("bands").alias("band")).withColumn("component", F.col("node"))
    members = stored(_mixed(members))
    order = F.xxhash64("node")
    links = compared = groups = None
    for share in (0, 1 / 64):
        if share:
            leads = (members.where(order < int(-(1 << 63) + share * (1 << 64)))
                     .select("band", F.col("node").alias("other"), F.col("component").alias("other_component")))
        else:
            leads = members.groupBy("band").agg(F.min_by(F.struct(F.col("node").alias("other"), F.col(
                "component").alias("other_component")), order).alias("lead")).select("band", "lead.*")
        pairs = (members.join(leads, "band").where("component <> other_component")
                 .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        compared = stored(pairs)
        found = _confirmed(_likely(compared, sets, percent), sets, texts, size, percent)
        links = found if links is None else links.unionByName(found)
        groups = stored(components(links))
        members = stored(_mixed(members.drop("component").join(groups, "node", "left")
                                .withColumn("component", F.coalesce("component", "node"))))
    return stored(components(links.unionByName(_linked_across(members, sets, texts, size, percent))))


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                     percent: int = 80) -> DataFrame:
    """``key, n_shingles, component_id, kept`` for each row.

    ``n_shingles`` counts the distinct runs of ``size`` words, with A-Z in lower case; a shorter text
    is one run. ``component_id`` is the least key among the texts reachable over links of at least
    ``percent`` per cent similarity, and ``kept`` marks the rows that have that key. Texts that
    are null, empty or blank are linked with nothing and kept. Repeated rows each give a row.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("row", F.monotonically_increasing_id())
    found = stored(described(docs, "text", size))
    firsts = stored(found.where("_set.n > 0").groupBy("_set.node").agg(F.min("row").alias("row")))
    # One row stands for all texts with equal sets.
    sets = stored(found.select("row", "_set.*").join(firsts.select("row"), "row"))
    linked = linked_sets(sets, found.select("row", "text"), size, percent)
    rows = (found.select("key", F.col("_set.n").alias("n_shingles"), F.col("_set.node").alias("node"))
            .join(linked, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = rows.where("component IS NOT NULL").groupBy("component").agg(F.min("key").alias("least"))
    component = F.when(F.col("component").isNull(), F.col("key")).otherwise(F.col("least"))
    return (rows.join(least, "component", "left").withColumn("component_id", component)
            .select(F.col("key").alias(key), "n_shingles", "component_id",
                    F.col("key").eqNullSafe(F.col("component_id")).alias("kept")))
