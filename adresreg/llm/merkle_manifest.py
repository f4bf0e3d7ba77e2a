"""A Merkle manifest of documents, kept as a log of tree nodes.

Each language's documents, in order of doc_id, are the leaves of a binary hash
tree, and the trees' roots are the leaves of a last one.  A node is the hash of
its one or two children, as hexadecimal text.

Builders each take an aligned run of 1,024 leaves and append a node to their
log as soon as its children are complete, so a log lists its subtree in
postorder.  The roots of the runs are the leaves of the next tier, which is
built alike, until one run holds the rest of a tree.  In postorder, a node's
place follows from the number of leaves before it and the size of its own
subtree.  A proof therefore reads its siblings straight from the logs.

A proof is an array of steps from leaf to root.  A step holds the sibling
before and the one after the node; where there is none, it holds an empty text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adresreg.llm.tables import store_table
from adresreg.operators.ordering import number_rows_by

HEIGHT = 10  # levels above the leaves of a run
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
LOG = "tree string, run long, total long, nodes binary"


def leaf_digest(values: Sequence[Column]) -> Column:
    """Hash of a row's values.  Each is written as its length in bytes, a colon
    and itself, a null as a dash, so no two rows are written alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def append_run(leaves: list[str], height: int) -> list[str]:
    """The nodes of a subtree of ``height`` levels above its leaves, each
    appended once its children are complete."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(height + 1)]

    def append(node: str, level: int) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < height and len(waiting[level]) == 2:
            close(level)

    def close(level: int) -> None:
        parent = sha256("".join(waiting[level]).encode()).hexdigest()
        waiting[level].clear()
        append(parent, level + 1)

    for leaf in leaves:
        append(leaf, 0)
    for level in range(height):
        if waiting[level]:
            close(level)
    return log


def postorder_place(index: np.ndarray, level: int, leaves: int) -> np.ndarray:
    """Places of the nodes number ``index`` of a level in the log of a run.

    The L leaves before a node, a multiple of its own width, have completed
    L + L/2 + L/4 + ... nodes, which is 2 L less the ones in L's binary form.
    The node itself ends its own subtree.
    """
    first = index << level
    own = np.minimum(leaves - first, 1 << level)
    subtree = sum((own + (1 << k) - 1) >> k for k in range(level + 1))
    ones = np.bitwise_count(first).astype(np.int64)
    return 2 * first - ones + subtree - 1


def _write_run(height: int):
    """A function that turns the leaves of one run into its log."""
    def write(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("index")
        total = rows["total"][0].as_py()
        log = append_run(rows["digest"].to_pylist(), min(height, (total - 1).bit_length()))
        return pa.table({"tree": [key[0].as_py()], "run": pa.array([key[1].as_py()], pa.int64()),
                         "total": pa.array([total], pa.int64()), "nodes": [bytes.fromhex("".join(log))]})

    return write


def _read_paths(height: int):
    """A function that adds proofs to rows of one run, from its log and its own proof."""
    def read(rows: pa.Table, runs: pa.Table) -> pa.Table:
        run = runs.to_pylist()[0]
        log, above = run["nodes"].hex(), run["above"] or []
        nodes = [log[k:k + 64] for k in range(0, len(log), 64)]
        levels = min(height, (run["total"] - 1).bit_length())
        leaves = min(1 << height, run["total"] - (run["run"] << height))
        nothing = len(nodes)
        texts = pa.array(nodes + [""] + [s[side] for s in above for side in ("before", "after")])
        place = rows["index"].to_numpy() % (1 << height)
        before = np.full((len(place), levels + len(above)), nothing)
        after = before.copy()
        for level in range(levels):
            node = place >> level
            other = node ^ 1
            there = other << level < leaves
            where = postorder_place(np.where(there, other, 0), level, leaves)
            before[:, level] = np.where(node & 1 == 1, where, nothing)
            after[:, level] = np.where(there & (node & 1 == 0), where, nothing)
        before[:, levels:] = nothing + 1 + 2 * np.arange(len(above))
        after[:, levels:] = nothing + 2 + 2 * np.arange(len(above))
        steps = pa.StructArray.from_arrays([texts.take(pa.array(x.ravel())) for x in (before, after)], fields=list(STEP))
        offsets = pa.array(np.arange(len(place) + 1, dtype=np.int32) * before.shape[1])
        return rows.drop_columns(["run"]).append_column("path", pa.ListArray.from_arrays(offsets, steps))

    return read


def write_logs(leaves: DataFrame, height: int = HEIGHT) -> list[DataFrame]:
    """The logs of all trees, a table for each tier, the leaves' own first.

    ``leaves`` has tree, index (from 0), total (leaves of the tree) and digest.
    """
    tiers = []
    while True:
        runs = leaves.select("tree", F.shiftright("index", height).alias("run"), "index", "total", "digest")
        tiers.append(store_table(runs.groupBy("tree", "run").applyInArrow(_write_run(height), LOG), "tree-log"))
        higher = tiers[-1].filter(F.col("total") > 1 << height)
        if higher.isEmpty():
            return tiers
        leaves = higher.select("tree", F.col("run").alias("index"), F.ceil(F.col("total") / (1 << height)).alias("total"),
                               _last_node().alias("digest"))


def _last_node() -> Column:
    return F.lower(F.hex(F.expr("substring(nodes, -32, 32)")))


def tree_roots(tiers: list[DataFrame], height: int = HEIGHT) -> DataFrame:
    """(tree, root) of every tree: the last node of the run that ends it."""
    ends = [t.filter(F.col("total") <= 1 << height).select("tree", _last_node().alias("root")) for t in tiers]
    roots = ends[0]
    for more in ends[1:]:
        roots = roots.union(more)
    return roots


def with_paths(rows: DataFrame, tiers: list[DataFrame], height: int = HEIGHT) -> DataFrame:
    """``rows``, which name a leaf by tree and index, with its proof (path)."""
    step = "array<struct<before:string,after:string>>"

    def extend(rows: DataFrame, logs: DataFrame) -> DataFrame:
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + f", path {step}"
        return (rows.withColumn("run", F.shiftright("index", height)).groupBy("tree", "run")
                .cogroup(logs.groupBy("tree", "run")).applyInArrow(_read_paths(height), schema))

    above = None  # proofs of the roots of this tier's runs
    for depth in reversed(range(len(tiers))):
        logs = tiers[depth]
        logs = logs.withColumn("above", F.lit(None).cast(step)) if above is None else logs.join(above, ["tree", "run"], "left")
        if depth:
            lower = tiers[depth - 1].filter(F.col("total") > 1 << height).select("tree", F.col("run").alias("index"))
            above = extend(lower, logs).select("tree", F.col("index").alias("run"), F.col("path").alias("above"))
    return extend(rows, logs)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def _place_leaves(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` with their index in their tree and the tree's total."""
    placed = number_rows_by(leaves, ["tree", *order], "place", materialize=lambda df: store_table(df, "leaves"))
    trees = placed.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("total"))
    return placed.join(trees, "tree").withColumn("index", F.col("place") - F.col("first")).drop("place", "first")


def prove_documents(docs: DataFrame, found: Mapping[str, str] | None = None, height: int = HEIGHT) -> DataFrame:
    """Build the manifest of ``docs`` and check every document against it.

    ``found`` names, for some of FIELDS, the columns that hold the values met
    in the copy under test; other fields are tested as recorded.  Returns per
    row doc_id, leaf, subroot (its language's root), root, proof_sha256 (hash
    of the proof's siblings), folded_root (the root that the values found lead
    to) and verified (whether that is the manifest's).

    Nulls and empty texts have leaves of their own.  Null is the first language, a null doc_id
    the last document of its language; rows that repeat a doc_id stand in the order of their leaves.
    """
    found = found or {}
    leaves = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("tree"),
        leaf_digest([F.col(f) for f in FIELDS]).alias("digest"),
        leaf_digest([F.col(found.get(f, f)) for f in FIELDS]).alias("found"))
    leaves = _place_leaves(leaves, ["doc_id", "digest", "found"])
    tiers = write_logs(leaves, height)
    languages = _place_leaves(tree_roots(tiers, height).select(F.lit("").alias("tree"), F.col("tree").alias("lang"),
                                                       F.col("root").alias("digest")), ["lang"])
    last = write_logs(languages, height)
    tops = (with_paths(languages.select("tree", "index", "lang", F.col("digest").alias("subroot")), last, height)
            .join(tree_roots(last, height), "tree").select(F.col("lang").alias("tree"), "subroot", "root", F.col("path").alias("top")))
    path = F.concat("path", "top")
    siblings = F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")
    return (with_paths(leaves.drop("total"), tiers, height).join(store_table(tops, "tree-roots"), "tree")
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                    folded(F.col("found"), path).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
