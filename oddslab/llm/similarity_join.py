"""Near-duplicate texts: a Jaccard join of word n-grams by chosen paths.

Every text is the set of its five-word shingles.  In each of several runs the
texts are split recursively: a node picks a random coordinate, and texts go on
together if they share the smallest shingle under that coordinate's order.  Two
sets agree there with a probability equal to their Jaccard similarity, so similar
texts stay together and others part.  Small buckets are compared by brute force;
so are buckets that hardly shrink when split, because nearly all of their texts
are similar.  Those are cut into blocks, and each pair of blocks is a task.  The
more often its buckets were split, the likelier a text has lost a partner in a run,
so texts from deeply split buckets go through further runs.

Within a bucket short sketches first rule out texts without a likely partner.  The
shingle sets of the others are then intersected exactly.  A pair that meets in
several runs counts in the first only.  Buckets report link counts and one edge per
text, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslab.llm.exact_dedup import copy_groups
from oddslab.llm.rolling import mix, shingle_hashes
from oddslab.storage import new_run_dir

COORDINATES = 64

_SIGNED = ["doc_id", "digest", "least"]
_TASK = "task:bigint,run:int,block:int,crossed:boolean,leaves:array<bigint>"


def _shingles(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, end to end, and their numbers."""
    codes, counts = shingle_hashes([(t or "").lower().encode() for t in texts], size)
    row = np.repeat(np.arange(len(texts)), counts)
    order = np.lexsort((codes, row))
    codes = codes[order]
    first = np.ones(len(codes), bool)
    first[1:] = (codes[1:] != codes[:-1]) | (row[1:] != row[:-1])
    return codes[first], np.bincount(row[first], minlength=len(texts))


def _signatures(docs: DataFrame, size: int, orders: range = range(COORDINATES)) -> DataFrame:
    """``doc_id, digest`` of the shingle set and its smallest shingle in each of ``orders``.

    Both are null for texts without a word and for rows without an id.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = batch.column(0)
                codes, counts = _shingles([t if i.is_valid else None for i, t in zip(ids, batch.column(1).to_pylist())], size)
                some = np.flatnonzero(counts)
                if not len(some):
                    yield pa.record_batch([ids, pa.nulls(len(ids), pa.string()), pa.nulls(len(ids), pa.list_(pa.int32()))], names=_SIGNED)
                    continue
                starts = (np.cumsum(counts) - counts)[some]
                sums = np.stack([np.add.reduceat(mix(codes, k), starts) for k in (1, 2)], 1)
                short = (codes >> np.uint64(32)).astype(np.uint32)
                least = np.empty((len(some), len(orders)), np.uint32)
                for at_order, k in enumerate(orders):
                    salt = int(mix(np.array([k + 1], np.uint64))[0])
                    least[:, at_order] = np.minimum.reduceat((short ^ np.uint32(salt >> 32)) * np.uint32(salt & 0xFFFFFFFF | 1), starts)
                digests = pa.array([s.tobytes().hex() for s in sums])
                values = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * len(orders), pa.int32()), pa.array(least.view(np.int32).ravel()))
                place = pa.array(np.cumsum(counts > 0) - 1, mask=counts == 0)
                yield pa.record_batch([ids, digests.take(place), values.take(place)], names=_SIGNED)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, digest string, least array<int>")


def _buckets(sets: DataFrame, runs: range, levels: int, bucket_size: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """``doc_id, run, node, size`` of the buckets of at least two sets; ``doc_id, splits``.

    The root splits twice before buckets are counted, so that texts which share one
    passage don't all meet.  A node then splits until it has at most ``bucket_size``
    sets, until a split leaves more than half of it together, or until it comes from
    ``levels`` splits.  The second table has a row for each set in a node that was
    split more than twice, with the number of splits.  ``least`` has ``levels``
    coordinates for each of ``runs``.
    """
    spark = sets.sparkSession
    rows = sets.select("doc_id", "least", F.explode(F.sequence(F.lit(runs.start), F.lit(runs.stop - 1))).alias("run"))
    rows = rows.select("*", F.col("run").cast("long").alias("node"), F.lit(None).cast("long").alias("parent_size"))
    leaves, deeper = [], []

    def path(level: int) -> Column:
        return F.get("least", F.col("run") - runs.start + level * len(runs))

    for level in range(1, levels):
        taken = [path(0), path(1)] if level == 1 else [path(level)]
        rows = rows.select("doc_id", "run", "parent_size", F.xxhash64("node", *taken).alias("node"))
        sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        rows.join(sizes, "node").write.parquet(f"{folder}/level={level}")
        sized = spark.read.parquet(f"{folder}/level={level}").select("doc_id", "run", "node", "size", "parent_size")
        dense = F.coalesce(2 * F.col("size") > F.col("parent_size"), F.lit(False))
        final = (F.col("size") <= bucket_size) | dense | F.lit(level == levels - 1)
        leaves.append(sized.where(final).drop("parent_size"))
        large = sized.where(~final)
        deeper.append(large.select("doc_id", F.lit(level + 2).alias("splits")))
        if large.isEmpty():
            break
        rows = large.drop("parent_size").withColumnRenamed("size", "parent_size").join(sets.select("doc_id", "least"), "doc_id")
    return reduce(DataFrame.unionByName, leaves), reduce(DataFrame.unionByName, deeper)


def runs_needed(threshold: float, recall: float, splits: int) -> int:
    """Runs of so many splits after which a pair at the threshold has met with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**splits))


def coordinates_needed(threshold: float, recall: float) -> int:
    """Coordinates for the first runs: at least three for each, so that every run can split."""
    return max(COORDINATES, 3 * runs_needed(threshold, recall, 2))


def _repeated_buckets(docs: DataFrame, sets: DataFrame, words: int, threshold: float, recall: float, bucket_size: int, folder: str) -> tuple[DataFrame, int]:
    """Buckets of as many runs as the splits of each text need, and the number of runs.

    All texts take part in the runs that two splits need.  Those in nodes that were
    split more often go on, with new coordinates, to the number their splits need.
    """
    runs = runs_needed(threshold, recall, 2)
    levels = coordinates_needed(threshold, recall) // runs
    buckets, deeper = _buckets(sets, range(runs), levels, bucket_size, f"{folder}/splits=2")
    most = runs_needed(threshold, recall, levels)
    for splits in range(3, levels + 1):
        again = deeper.where(F.col("splits") >= splits).select("doc_id").distinct()
        if again.isEmpty():
            break
        if splits == 3:
            used = coordinates_needed(threshold, recall)
            orders = range(used, used + (most - runs) * levels)
            signed = _signatures(docs, words, orders).where("digest is not null").drop("digest")
            signed.join(again, "doc_id").dropDuplicates(["doc_id"]).write.parquet(f"{folder}/signatures")
            first, signed = runs, docs.sparkSession.read.parquet(f"{folder}/signatures")
        more = range(runs, runs_needed(threshold, recall, splits))
        own = F.slice("least", (runs - first) * levels + 1, len(more) * levels).alias("least")
        found, split = _buckets(signed.join(again, "doc_id").select("doc_id", own), more, levels, bucket_size, f"{folder}/splits={splits}")
        buckets, deeper, runs = buckets.unionByName(found), deeper.unionByName(split), more.stop
    return buckets, runs


def _by_task(rows: DataFrame, bucket_size: int) -> DataFrame:
    """Deal bucket rows to tasks; a large bucket is one task per pair of blocks."""
    blocks = F.ceil(F.col("size") / bucket_size).cast("int")
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
    other = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    dealt = dealt.select("*", other).withColumn("task", F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")))
    return dealt.withColumn("crossed", F.col("block") != F.col("other")).drop("other", "size").repartition("task").sortWithinPartitions("task", "doc_id")


def _grouped(batches: Iterator[pa.RecordBatch], rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables of whole tasks, of about ``rows`` rows, from batches sorted by task."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held)
            tasks = table["task"].to_numpy()
            cut = int(np.flatnonzero(tasks != tasks[-1])[-1]) + 1 if tasks[0] != tasks[-1] else 0
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
    if held and sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _met_before(leaves: np.ndarray, run: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether the sets of each pair share a bucket of an earlier run."""
    earlier = np.arange(leaves.shape[1]) < run[i, None]
    return ((leaves[i] == leaves[j]) & (leaves[i] != 0) & earlier).any(1)


def _likely(runs: int, least_agreeing: int) -> Callable:
    """Keep the rows that have a likely partner which they meet here first."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _grouped(batches):
            task, run, block = (table[c].to_numpy() for c in ("task", "run", "block"))
            crossed = table["crossed"].to_numpy()
            leaves = _matrix(table["leaves"], runs)
            sketch = _matrix(table["least"], COORDINATES).astype(np.uint8)
            useful = np.zeros(len(task), bool)
            for gap in range(1, int(np.unique(task, return_counts=True)[1].max())):
                i = np.flatnonzero((task[gap:] == task[:-gap]) & (~crossed[gap:] | (block[gap:] != block[:-gap])))
                for part in np.array_split(i, len(i) // 50_000 + 1):
                    part = part[(sketch[part] == sketch[part + gap]).sum(1) >= least_agreeing]
                    part = part[~_met_before(leaves, run, part, part + gap)]
                    useful[part] = useful[part + gap] = True
            kept = table.filter(pa.array(useful)).select(["doc_id", "task", "run", "block", "crossed", "leaves"])
            yield from kept.to_batches()

    return check


def intersections(codes: np.ndarray, row: np.ndarray, n: int, together: int = 4096) -> np.ndarray:
    """Sizes of all intersections of ``n`` sets given as codes and their rows.

    Codes in one set only can't meet; the others become columns of 0/1 matrices
    whose products count the common ones.
    """
    order = np.argsort(codes, kind="stable")
    codes, row = codes[order], row[order]
    new = np.concatenate([[True], codes[1:] != codes[:-1]])
    token = np.cumsum(new) - 1
    shared = np.bincount(token) > 1
    column = (np.cumsum(shared) - 1)[token]
    row, column = row[shared[token]], column[shared[token]]
    common = np.zeros((n, n), np.float32)
    for low in range(0, int(shared.sum()), together):
        a, b = np.searchsorted(column, (low, low + together))
        part = np.zeros((n, min(together, int(shared.sum()) - low)), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        common += part @ part.T
    return common


def _least_connected(ids: np.ndarray, near: np.ndarray) -> np.ndarray:
    """The smallest id that a chain of links leads to, for each row."""
    least, before = ids, None
    while before is None or (least != before).any():
        before = least
        least = np.minimum(before, np.where(near, before, np.iinfo(np.int64).max).min(1))
    return least


def _links(runs: int, threshold: float) -> Callable:
    """Exact links in each task: per set their number, and the smallest id it reaches."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _grouped(batches, 2000):
            ids, task, run, block, weight = (table[c].to_numpy() for c in ("doc_id", "task", "run", "block", "weight"))
            crossed, leaves = table["crossed"].to_numpy(), _matrix(table["leaves"], runs)
            sets = table["shingles"].combine_chunks()
            codes, ends = sets.flatten().to_numpy(), np.append(0, np.cumsum(sets.value_lengths().to_numpy()))
            edges = np.flatnonzero(np.diff(task)) + 1
            for a, b in zip([0, *edges], [*edges, len(task)]):
                if b - a < 2:
                    continue
                size = np.diff(ends[a : b + 1])
                common = intersections(codes[ends[a] : ends[b]], np.repeat(np.arange(b - a), size), b - a)
                near = common * (1 + threshold) >= threshold * (size[:, None] + size) - 1e-3
                np.fill_diagonal(near, False)
                if crossed[a]:
                    near &= block[a:b, None] != block[a:b]
                for r in range(int(run[a])):
                    own = leaves[a:b, r]
                    near &= (own[:, None] != own) | (own[:, None] == 0)
                some = near.any(1)
                columns = ids[a:b], near @ weight[a:b], _least_connected(ids[a:b], near)
                yield pa.record_batch([pa.array(c[some]) for c in columns], names=["doc_id", "links", "other"])

    return link


def connected(edges: DataFrame, folder: str) -> DataFrame:
    """``doc_id, class_id``: the smallest id that each id in ``edges`` is linked to.

    Alternating star contractions: every node links its larger neighbours, then its
    smaller ones, to the smallest it knows.  The number of rounds grows with the
    logarithm of the longest chain.  Ids without an edge are not in the result.
    """
    spark = edges.sparkSession
    edges = edges.toDF("a", "b").where("a <> b")
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for k in range(200):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(least, "a")
        edges = joined.select("a", F.col("m").alias("b")).union(joined.where("b <> m").select("b", "m")).distinct()
        edges.write.parquet(f"{folder}/stars={k}")
        edges = spark.read.parquet(f"{folder}/stars={k}")
        now = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return edges.toDF("doc_id", "class_id")
        before = now
    raise RuntimeError("chains of links have not settled")


def similar_texts(docs: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.9999, bucket_size: int = 1000) -> DataFrame:
    """``doc_id, class_id, n_links``: one row for each row of ``docs``.

    ``n_links`` counts the other documents whose shingle sets have a Jaccard
    similarity of at least ``threshold``; ``class_id`` is the same for all documents
    that chains of links connect, and is one of their ids.  Words are lower-cased
    and separated by white space.  A text without words, null included, has no links
    and is its own class.  ``recall`` is the share of the links at exactly the
    threshold that meet in a bucket, however often buckets are split; closer texts are
    found more surely.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "similar")
    _signatures(docs, words, range(coordinates_needed(threshold, recall))).write.parquet(f"{folder}/signatures")
    everything = spark.read.parquet(f"{folder}/signatures")
    signed = everything.where("digest is not null")
    copy_groups(signed.select("doc_id", "digest"), "doc_id", ["digest"]).drop("digest").write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    heads = copies.where("doc_id = keep_id").select("doc_id", F.col("group_size").alias("weight")).distinct()
    sets = signed.drop("digest").join(heads, "doc_id").dropDuplicates(["doc_id"])

    buckets, runs = _repeated_buckets(docs, sets, words, threshold, recall, bucket_size, f"{folder}/buckets")
    slot = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(F.try_element_at("by_run", r), F.lit(0).cast("long")))
    own = buckets.groupBy("doc_id").agg(F.collect_list(F.struct("run", "node", "size")).alias("met"))
    own = own.withColumn("by_run", F.map_from_entries(F.transform("met", lambda m: F.struct(m["run"], m["node"])))).select("doc_id", slot.alias("leaves"), "met")
    met = own.join(sets.select("doc_id", F.slice("least", 1, COORDINATES).alias("least")), "doc_id").select("doc_id", "leaves", "least", F.inline("met"))
    likely = f"doc_id long, {_TASK.replace(':', ' ')}"
    slack = 4 * math.sqrt(COORDINATES * threshold * (1 - threshold))
    _by_task(met, bucket_size).mapInArrow(_likely(runs, int(COORDINATES * threshold - slack)), likely).write.parquet(f"{folder}/likely")

    def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                codes, counts = _shingles(batch.column(1).to_pylist(), words)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array((codes >> np.uint64(32)).astype(np.uint32).view(np.int32)))
                yield pa.record_batch([batch.column(0), lists, *batch.columns[2:]], names=["doc_id", "shingles", "weight", "tasks"])

    task = [f.split(":")[0] for f in _TASK.split(",")]
    wanted = spark.read.parquet(f"{folder}/likely").groupBy("doc_id").agg(F.collect_list(F.struct(*task)).alias("tasks"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(heads.join(wanted, "doc_id"), "doc_id").dropDuplicates(["doc_id"])
    sent = texts.mapInArrow(with_shingles, f"doc_id long, shingles array<int>, weight long, tasks array<struct<{_TASK}>>")
    sent = sent.select("doc_id", "shingles", "weight", F.inline("tasks")).repartition("task").sortWithinPartitions("task")
    sent.mapInArrow(_links(runs, threshold), "doc_id long, links long, other long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    classes = connected(links.select("doc_id", "other"), folder)
    counted = links.groupBy("doc_id").agg(F.sum("links").alias("links")).join(classes, "doc_id", "left")
    found = counted.select(F.col("doc_id").alias("keep_id"), "links", F.coalesce("class_id", "doc_id").alias("class_id"))
    near = copies.join(found, "keep_id", "left").select(
        "doc_id",
        F.coalesce("class_id", "keep_id").alias("class_id"),
        (F.col("group_size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    alone = everything.where("digest is null")
    return near.unionByName(alone.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def drop_similar(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class of near duplicates."""
    others = similar_texts(docs, threshold).where("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def similar_texts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes and link counts for all ``documents``."""
    return similar_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
