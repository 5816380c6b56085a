"""Near-duplicate documents by bottom-k sketches of their five-word shingles.

One hash function orders all shingles; a document's sketch is its k smallest. Sketches are
turned into inverted lists, one per retained value, and the documents of a list are
candidates for a link:

- Documents with equal shingle sets are one from the start.
- Values in at most ``SHORT_LIST`` sketches: every pair of the list is a candidate. The number
  of values a pair shares bounds its similarity, and the sketch of the union estimates it.
- Values in more sketches (common passages, large groups of copies): a list only proposes its
  first document. That suffices to find large groups, not every link. Two similar documents
  that share no rare value have sketches made of common values; such documents are few, and
  those outside the largest group are compared with all of them, block by block.

Every link is confirmed on the full shingle sets. With k = 64, two documents at the limit of
similarity share 48 retained values on average; the rules above need 28, which fails for
about one pair in ten million. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm.components import connected_components
from feedforge.llm.runtime import documents, prepare, stored
from feedforge.llm.textbytes import byte_codes, mix, powers, shingle_hashes, slices, word_hashes, words

WIDTH = 5
PERCENT = 75
RETAINED = 64
LEAST_SHARED = 28 / 64  # of the retained values, for two documents at the limit
SHORT_LIST = 32
ID_SLOTS = 1 << 20
MEMBERS_PER_BLOCK, ASKING_PER_BLOCK = 4_000, 2_000

_CODES = byte_codes(seed=3, fold_case=True)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text in a slice."""
    start, end, row = words(data, offsets)
    hashes = word_hashes(data, start, end, _CODES)
    shingles, of = shingle_hashes(hashes, row, WIDTH)
    bounds = np.searchsorted(of, np.arange(len(offsets)))
    first = np.searchsorted(row, np.arange(len(offsets)))
    sets = []
    for i in range(len(offsets) - 1):
        own = shingles[bounds[i] : bounds[i + 1]]
        few = hashes[first[i] : first[i + 1]]
        if not len(own) and len(few):  # fewer words than a shingle: the whole sequence is one
            own = mix((few * powers(len(few), 0x2545F4914F6CDD1D)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(few)))
        sets.append(np.unique(own))
    return sets


def _sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, sketch``; the digest is of the whole set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(1)):
                sets = shingle_sets(data, offsets)
                kept = [(s[:RETAINED] ^ np.uint64(1 << 63)).view(np.int64) for s in sets]  # signed order is hash order
                flat = pa.ListArray.from_arrays(np.cumsum([0, *map(len, kept)]).astype(np.int32), pa.array(np.concatenate(kept)))
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                arrays = [batch.column(0).slice(first, end - first), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()), flat]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_shingles", "digest", "sketch"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, digest binary, sketch array<long>")


def _whole_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id, shingles binary`` of the documents in ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(1)):
                sets = pa.array([s.tobytes() for s in shingle_sets(data, offsets)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), sets], ["doc_id", "shingles"])

    # The hashes of the ids are a table of at most ID_SLOTS rows, so it can be broadcast. It
    # keeps most texts that aren't asked for out of the shuffle; the join on the id decides.
    wanted = ids.select("doc_id").distinct()
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS)).alias("slot")
    likely = docs.select("*", slot).join(F.broadcast(wanted.select(slot).distinct()), "slot", "left_semi").drop("slot")
    return likely.join(wanted, "doc_id", "left_semi").mapInArrow(run, "doc_id long, shingles binary")


def similar(common: np.ndarray | int, one: int, other: np.ndarray | int) -> np.ndarray | bool:
    return 100 * common >= PERCENT * (one + other - common)


def _confirmed(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` whose full shingle sets are similar enough."""
    sets = _whole_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(i)] for i in (2, 3)]
            good = [bool(similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y))) for x, y in zip(*sides, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    both = pairs.select("a", "b").join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return both.select("a", "b", "set_a", "set_b").mapInArrow(run, "a long, b long")


def _estimate(one: Column, other: Column) -> Column:
    """Share of common values among the smallest of the union, as many as the smaller sketch has."""
    n = F.least(F.size(one), F.size(other))
    union = F.slice(F.array_sort(F.array_union(one, other)), F.lit(1), n)
    return F.size(F.array_intersect(union, F.array_intersect(one, other))) / n


def _from_short_lists(lists: DataFrame, sketches: DataFrame, common: DataFrame) -> DataFrame:
    """Candidate pairs ``a, b, shared`` from the lists of rare values."""
    members = lists.where(F.col("n_lists") <= SHORT_LIST).groupBy("value").agg(F.sort_array(F.collect_set(F.struct("doc_id", "n_shingles", "size"))).alias("docs"))
    # A list has at most SHORT_LIST documents; only pairs of about equal size can be similar.
    paired = members.select(F.explode("docs").alias("x"), "docs").select("x", F.explode("docs").alias("y")).where(
        (F.col("x.doc_id") < F.col("y.doc_id"))
        & (100 * F.least("x.n_shingles", "y.n_shingles") >= PERCENT * F.greatest("x.n_shingles", "y.n_shingles"))
    )
    counted = paired.groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).agg(
        F.count("*").alias("shared"), F.min(F.least("x.size", "y.size")).alias("size")
    )
    # Common values may be shared too: at most as many as the document with fewer of them has.
    counts = common.select("doc_id", "n_common")
    bounded = (
        counted.join(counts.toDF("a", "common_a"), "a", "left")
        .join(counts.toDF("b", "common_b"), "b", "left")
        .where(F.col("shared") + F.least(F.coalesce("common_a", F.lit(0)), F.coalesce("common_b", F.lit(0))) >= LEAST_SHARED * F.col("size"))
    )
    values = sketches.select("doc_id", "sketch")
    return (
        bounded.select("a", "b", "shared")
        .join(values.toDF("a", "sketch_a"), "a")
        .join(values.toDF("b", "sketch_b"), "b")
        .where(_estimate(F.col("sketch_a"), F.col("sketch_b")) >= LEAST_SHARED)
        .select("a", "b", "shared")
    )


def _links_outside(spark: SparkSession, docs: DataFrame, group: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of linked components among ``doc_id, component`` rows.

    Every link between components has an end outside the largest one, so only those
    documents ask; all answer.
    """
    largest = group.groupBy("component").count().orderBy(F.desc("count"), "component").limit(1).select("component")
    sets = stored(spark, _whole_sets(docs, group).join(group, "doc_id"), "sets")
    asking = sets.join(F.broadcast(largest), "component", "left_anti")
    n_members = max(1, -(-group.count() // MEMBERS_PER_BLOCK))
    n_asking = max(1, -(-asking.count() // ASKING_PER_BLOCK))

    def dealt(frame: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("doc_id"), F.lit(own_blocks)).cast("int").alias(own)
        # New names for the columns, as both sides come from one table.
        return frame.select(F.col("component").alias("of"), F.col("shingles").alias("set"), block, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    def compare(asked: pa.Table, members: pa.Table) -> pa.Table:
        found: set[tuple[int, int]] = set()
        if len(asked) and len(members):
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in members["set"]]
            size = np.array([len(s) for s in sets])
            values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
            order = np.argsort(values, kind="stable")
            values, owner = values[order], owner[order]
            components = members["of"].to_numpy()
            for component, shingles in zip(asked["of"].to_pylist(), asked["set"], strict=True):
                own = np.frombuffer(shingles.as_buffer(), np.uint64)
                low, high = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
                hits = np.repeat(low - np.append(0, np.cumsum(high - low)[:-1]), high - low) + np.arange((high - low).sum())
                common = np.bincount(owner[hits], minlength=len(sets))
                for i in np.flatnonzero(similar(common, len(own), size) & (components != component)):
                    found.add((component, int(components[i])))
        pairs = np.array(list(found), dtype=np.int64).reshape(-1, 2)
        return pa.table([pairs[:, 0], pairs[:, 1]], ["a", "b"])

    keys = ["asking", "member"]
    return (
        dealt(asking, "asking", n_asking, "member", n_members)
        .groupBy(*keys)
        .cogroup(dealt(sets, "member", n_members, "asking", n_asking).groupBy(*keys))
        .applyInArrow(compare, "a long, b long")
    )


def near_copy_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: the group of near copies of every document.

    Documents are linked if their sets of lower-cased five-word shingles have a Jaccard
    similarity of at least 0.75. ``component_id`` is the smallest id reachable over links;
    ``kept`` marks that document. A text of one to four words is one shingle; null, empty and
    blank texts have none and are linked with nothing. Rows without an id are left out; rows
    that share an id are one document. Other columns are ignored.
    """
    prepare(spark)
    docs = documents(docs.where(F.col(id_col).isNotNull()), id_col, text_col)
    whole = stored(spark, _sketches(docs), "sketches")
    # A table of its own: Spark splits a digest that very many copies share only if both sides of
    # the join are plain shuffles.
    first = stored(spark, whole.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id")), "first_copies")
    alike = stored(spark, whole.where("n_shingles > 0").select("doc_id", "digest").join(first, "digest").select("doc_id", "first_id").distinct(), "copies")
    sketches = whole.join(alike.where("doc_id = first_id").select("doc_id"), "doc_id", "left_semi").where("n_shingles > 0")

    postings = sketches.select("doc_id", "n_shingles", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    # Stored for the same reason: very many documents may share a value.
    shared = stored(spark, postings.groupBy("value").agg(F.count("*").alias("n_lists"), F.min("doc_id").alias("leader")).where("n_lists > 1"), "shared_values")
    lists = stored(spark, postings.join(shared, "value"), "lists")
    in_long = lists.where(F.col("n_lists") > SHORT_LIST)
    common = stored(spark, in_long.groupBy("doc_id").agg(F.count("*").alias("n_common"), F.max("size").alias("size")), "common")
    mostly = common.where(F.col("n_common") >= LEAST_SHARED * F.col("size")).select("doc_id")

    leaders = (
        in_long.where("doc_id <> leader")
        .join(mostly, "doc_id", "left_semi")
        .groupBy("doc_id", "leader")
        .count()
        .groupBy("doc_id")
        .agg(F.max(F.struct("count", -F.col("leader"))).alias("best"))
        .select((-F.col("best.col2")).alias("a"), F.col("doc_id").alias("b"), F.col("best.count").alias("shared"))
    )
    candidates = stored(spark, _from_short_lists(lists, sketches, common).unionByName(leaders), "candidates")

    groups = connected_components(spark, _confirmed(docs, candidates))
    if not mostly.isEmpty():
        left = mostly.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        left = stored(spark, left.select("doc_id", F.coalesce("component", "doc_id").alias("component")), "mostly_common")
        merged = connected_components(spark, _links_outside(spark, docs, left)).toDF("component", "merged")
        alone = merged.select(F.col("component").alias("node"), "component").join(groups, "node", "left_anti")
        groups = groups.unionByName(alone).join(merged, "component", "left").select("node", F.coalesce("merged", "component").alias("component"))

    component = F.coalesce("component", "first_id", "doc_id")
    return (
        whole.select("doc_id", "n_shingles")
        .join(alike, "doc_id", "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )


def documents_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies in the ``documents`` table."""
    return near_copy_groups(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
