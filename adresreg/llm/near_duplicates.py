"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct word shingles.  Its sketch has 256
registers; each keeps the smallest of exponentially distributed values drawn
from the shingles, on a logarithmic scale.  The sketch of a union is the
register-wise maximum, and similar sets agree in most registers.

1. Documents with equal sets form one class; its smallest doc_id stands for it.
2. Bands of registers are hashed.  Classes that share a band are candidates,
   and connected candidates form a group.
3. Inside a group, the likelihood of the register comparisons estimates every
   pair's similarity.  Pairs that may reach the threshold are compared on
   their full sets.  Large groups are cut into blocks, so no task's size grows
   with a group; see ``_confirmed_links``.
4. The confirmed links' connected components are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adresreg.llm.components import connected_components
from adresreg.llm.tables import in_small_batches, passing_tables, read_table, store_table
from adresreg.llm.words import WordMemory, hand_back
from adresreg.operators.gid_sets import gid_set, key_number, rows_with_keys, rows_without_keys

REGISTERS = 256
BASE = 1.001          # ratio of neighbouring register values
RATE = 20.0           # keeps the registers of very small sets above 0
REACH = 12.0          # values over REACH / set size are not drawn; 1 register in 160,000 stays empty
MISS = 1e-5           # chance that a pair at the threshold shares no band
BLOCK_DOCS = 512      # documents and shingles of a group that one block holds
BLOCK_SHINGLES = 1_000_000
SLAB = 150_000        # shingles that are sketched together

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_word_hashes = WordMemory(xxhash.xxh3_64_intdigest)


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``width``-word shingles of ``text``.

    Words are runs without ASCII white space, with A-Z in lower case.  Fewer
    words than ``width`` make one shingle; no words make an empty set.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    _word_hashes.trim()
    span = min(width, len(words))
    mixed = np.full(len(words) - span + 1, span, np.uint64)
    for k in range(span):
        mixed = _mix(mixed + hashes[k:len(hashes) - span + 1 + k])
    return np.unique(mixed)


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of several non-empty sets, one row each.

    Every shingle is the seed of a random process that drops values on random
    registers, in ascending order.  Most values of a large set could not
    become a register's minimum; the process stops before it draws them.
    """
    sizes = np.array([len(s) for s in sets])
    state = np.concatenate(sets)
    limit = np.repeat(REACH / sizes, sizes)
    row = np.repeat(np.arange(len(sets)) * REGISTERS, sizes)
    value = np.zeros(len(state))
    least = np.full(len(sets) * REGISTERS, np.inf)
    while len(state):
        state = _mix(state + np.uint64(0x9E3779B97F4A7C15))
        value = value - np.log(((state >> np.uint64(11)) + 0.5) * 2.0**-53) / REGISTERS
        live = value < limit
        state, value, limit, row = state[live], value[live], limit[live], row[live]
        np.minimum.at(least, row + (state & np.uint64(REGISTERS - 1)).astype(np.int64), value)
    levels = np.floor(1 - np.log(least / RATE) / np.log(BASE))
    return np.clip(levels, 0, 65535).astype("<u2").reshape(len(sets), REGISTERS)


def estimate_similarity(first: np.ndarray, n_first: int, others: np.ndarray, n_others: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of one sketched set to each of ``others``.

    With relative sizes u and v, a register of the first set is the larger one
    with probability p(u - vJ) and the smaller one with p(v - uJ), where p(x) =
    -log_b(1 - x (b - 1) / b).  The log-likelihood of the three counts is
    concave in J, so its slope is bisected.
    """
    more = (first > others).sum(axis=1)
    less = (first < others).sum(axis=1)
    same = REGISTERS - more - less
    u = n_first / (n_first + n_others)
    v = 1 - u
    c = (BASE - 1) / BASE
    log_base = np.log(BASE)
    low, high = np.zeros(len(others)), np.minimum(u / v, v / u)
    for _ in range(20):
        j = (low + high) / 2
        x, y = u - v * j, v - u * j
        px = np.maximum(-np.log1p(-c * x) / log_base, 1e-12)
        py = np.maximum(-np.log1p(-c * y) / log_base, 1e-12)
        dx = -v * c / (1 - c * x) / log_base
        dy = -u * c / (1 - c * y) / log_base
        slope = more * dx / px + less * dy / py - same * (dx + dy) / np.maximum(1 - px - py, 1e-12)
        low, high = np.where(slope > 0, j, low), np.where(slope > 0, high, j)
    return (low + high) / 2


def band_rows(percent: int) -> int:
    """Registers in a band: as many as leave a pair at the threshold a chance
    under MISS to share no band."""
    return max(r for r in range(1, 17) if (1 - (percent / 100) ** r) ** (REGISTERS // r) < MISS)


def _sketch_batches(width: int):
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_shingles", pa.int64()),
                        ("set_key", pa.binary()), ("registers", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, text_keys = batch.columns
            keys, rows, sizes = [], [], []
            slab: list[np.ndarray] = []
            held = 0

            def close():
                if full := [s for s in slab if len(s)]:
                    found = iter(sketch(full))
                    rows.extend(next(found).tobytes() if len(s) else None for s in slab)
                else:
                    rows.extend([None] * len(slab))
                slab.clear()

            for text in texts:
                s = shingle_set(text.as_py(), width)
                sizes.append(len(s))
                keys.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                slab.append(s)
                held += len(s)
                if held > SLAB:
                    close()
                    held = 0
            close()
            yield pa.RecordBatch.from_arrays(
                [ids, text_keys, pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(rows, pa.binary())],
                schema=schema)
        hand_back(_word_hashes)

    return run


def _confirm_group(width: int, percent: int):
    """A function that links the documents of one group, or of two blocks."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        sets = [shingle_set(t, width) for t in group["text"].to_pylist()]
        registers = np.frombuffer(b"".join(group["registers"].to_pylist()), "<u2").reshape(-1, REGISTERS)
        side = group["side"].to_numpy()
        across = len(np.unique(side)) > 1
        _, root = np.unique(group["family"].to_numpy(), return_inverse=True)  # of the documents linked so far
        sizes = np.array([len(s) for s in sets])
        distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        found = []
        for i in range(len(ids)):
            open_to = (root != root[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
            open_to &= np.arange(len(ids)) > i
            if across:
                open_to &= side != side[i]
            js = np.flatnonzero(open_to)
            if len(js):
                likely = estimate_similarity(registers[i], sizes[i], registers[js], sizes[js])
                js = js[likely >= percent / 100 - 0.12]  # five standard errors
            if not len(js):
                continue
            mark = np.zeros(len(distinct), bool)
            mark[flat[starts[i]:starts[i] + sizes[i]]] = True
            shared = np.add.reduceat(mark[flat], starts, dtype=np.int64)[js]
            for j in js[100 * shared >= percent * (sizes[i] + sizes[js] - shared)]:
                if root[i] != root[j]:
                    root[root == root[j]] = root[i]
                    found.append((ids[i], ids[j]))
        return pa.table([pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64())],
                        schema=schema)

    return run


def _in_blocks(members: DataFrame) -> DataFrame:
    """``members`` with the number of blocks of their group and their own (side)."""
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    return (members.join(store_table(blocks, "blocks"), "component")
            .withColumn("side", F.pmod(F.xxhash64("doc_id"), "blocks")))


def _confirmed_links(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar documents of every group.

    First each block is compared in itself.  That settles groups of one block.
    In larger ones, which are mostly copies of one text, the heads of the
    families found so far are compared next.  Only groups that still hold
    several families then compare every two blocks.
    """
    def compare(placed: DataFrame, other: str) -> DataFrame:
        return store_table(
            placed.select("doc_id", "text_key", "component", "family", "registers", "side",
                          F.least("side", other).alias("low"), F.greatest("side", other).alias("high"))
            .join(texts, ["doc_id", "text_key"]).groupBy("component", "low", "high")
            .applyInArrow(_confirm_group(width, percent), "a long, b long"), "confirmed")

    def with_families(found: DataFrame) -> DataFrame:
        heads = found.select(F.col("a").alias("doc_id"), F.col("b").alias("head"))
        return large.join(heads, "doc_id", "left").withColumn("family", F.coalesce("head", "doc_id")).drop("head")

    def to_heads(links: DataFrame) -> DataFrame:
        """The same families, each document linked to the smallest of its own."""
        return connected_components(links).filter("node != component").toDF("a", "b")

    placed = _in_blocks(members)
    links = compare(placed.withColumn("family", F.col("doc_id")), "side")
    large = placed.filter("blocks > 1")
    if large.isEmpty():
        return links
    links = to_heads(links)
    heads = with_families(links).filter("doc_id = family").drop("blocks", "side")
    links = to_heads(links.union(compare(_in_blocks(heads), "side")))
    families = with_families(links)
    open_groups = families.groupBy("component").agg(F.min("family").alias("low"), F.max("family").alias("high")).filter("low < high")
    pairs = (families.join(open_groups, "component", "left_semi")
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .filter("other != side"))
    return links.union(compare(pairs, "other"))


def _id_set(ids: DataFrame, name: str) -> DataFrame:
    """The ids as a set of at most 8 MB, so that wide rows are looked up where they are read."""
    return F.broadcast(store_table(gid_set(ids.select(key_number([name]).alias("gid"))), "ids"))


def _text_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["text"].cast("string"))


def _decisions(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id, kept) for every row of ``docs``."""
    rows = in_small_batches(docs).select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"),
                                         _text_key(docs).alias("text_key"))
    sketches = store_table(
        rows.mapInArrow(_sketch_batches(width),
                        "doc_id long, text_key long, n_shingles long, set_key binary, registers binary"), "sketches")
    first = F.min_by(F.struct("text_key", "n_shingles", "registers"), F.struct("doc_id", "text_key"))
    classes = store_table(
        sketches.filter("doc_id is not null and set_key is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), first.alias("first")).select("set_key", "doc_id", "first.*"), "classes")

    size = band_rows(percent)
    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // size - 1)),
                        lambda k: F.xxhash64(k, F.substring("registers", k * 2 * size + 1, F.lit(2 * size))))
    banded = classes.select("doc_id", F.explode(bands).alias("band"))
    hubs = store_table(banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n"))
                       .filter("n > 1").select("band", "hub"), "hubs")
    # Linking a document's hubs to the smallest of them connects the same groups as
    # linking the document to each, but documents with the same hubs share their links.
    stars = banded.join(hubs, "band").groupBy("doc_id").agg(F.min("hub").alias("b"), F.collect_set("hub").alias("hubs"))
    candidates = stars.select(F.explode(F.array_append("hubs", F.col("doc_id"))).alias("a"), "b").filter("a != b")
    groups = connected_components(candidates)
    grouped = _id_set(groups, "node")
    members = store_table(groups.join(rows_with_keys(classes, grouped, ["doc_id"]), F.col("node") == F.col("doc_id")).select(
        "doc_id", "text_key", "component", "n_shingles", "registers"), "members")
    # The candidates' texts move once, by a plan that stays the same however many
    # there are; every comparison then reads these.
    texts = store_table(
        rows_with_keys(rows, grouped, ["doc_id"]).hint("merge").join(members.select("doc_id", "text_key").distinct(), ["doc_id", "text_key"])
        .groupBy("doc_id", "text_key").agg(F.first("text").alias("text")), "candidate-texts")
    linked = connected_components(_confirmed_links(members, texts, width, percent))

    found = store_table(
        classes.join(linked, classes.doc_id == linked.node, "left")
        .select("set_key", F.coalesce("component", "doc_id").alias("component")), "found")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (sketches.drop("registers").join(found, "set_key", "left")
            .select("doc_id", "text_key", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked when their shingle sets' Jaccard similarity is at
    least ``percent`` / 100.  ``component_id`` is the smallest doc_id that
    links reach, the document's own included; only that document is kept.
    Null, empty and blank texts have no shingles and stay alone.  A null
    doc_id can't be named as a partner: its row has a null component and is
    kept.  Rows that repeat a doc_id are returned as often as they came.
    """
    return _decisions(docs, width, percent).drop("text_key")


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of every group, the one with the smallest
    doc_id.  Rows that share a doc_id but not the text are decided one by one;
    of rows equal in both, one stays."""
    with passing_tables(docs.sparkSession):
        decided = (_decisions(docs, width, percent).filter("doc_id is not null").groupBy("doc_id", "text_key")
                   .agg(F.first("kept").alias("kept"), F.count("*").alias("n")))
        special = store_table(decided.filter("not kept or n > 1").select(
            F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "kept"), "dropped", lasting=True)
    ids = _id_set(special, "id")
    doc_id = [F.col("doc_id").cast("long")]
    others, named = rows_without_keys(docs, ids, doc_id), rows_with_keys(docs, ids, doc_id)

    # An outer join: the optimizer would let an anti-join look up all documents before the set does.
    found = named.join(special, (named["doc_id"] == special["id"]) & (_text_key(named) == special["key"]), "left")
    columns = [named[name] for name in docs.columns]
    single = others.union(found.filter(special["id"].isNull()).select(*columns))
    if special.filter("kept").isEmpty():
        return single
    copies = found.filter(special["kept"]).select(F.struct(*columns).alias("row"), special["id"], special["key"])
    return single.union(copies.dropDuplicates(["id", "key"]).select("row.*"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all documents: three-word shingles, similarity 0.85."""
    return near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)
