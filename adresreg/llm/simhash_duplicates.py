"""Near-duplicate documents by SimHash fingerprints.

A bit of a document's 64-bit fingerprint is set if more than half of its word
shingles' hashes have it.  Similar texts differ in few bits.  To find all
fingerprints at ``BITS`` or fewer differing bits without comparing all of them:

1. The fingerprint is cut into 32 segments of two bits, and each segment is
   mapped to its number of ones.  The Manhattan distance of two such vectors is
   never larger than the number of differing bits.
2. Of the vectors' two halves, one then has a distance of at most 1.  Each half
   is a point in a grid; a point meets its own cell and, if its sum is even,
   the neighbouring ones.  Points at distance 1 have sums of different parity,
   so every such pair meets once.
3. Fingerprints that meet are compared bit by bit.

Cells that hold more than ``CROWD`` different fingerprints aren't compared in
pairs; see ``crowd_links``, which is exact too and linear in their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adresreg.llm.components import connected_components
from adresreg.llm.tables import in_small_batches, read_table, store_table

BITS = 3
CROWD = 100
WIDTH = 3       # words in a shingle
SEED = 42
SLICE = 65_536  # shingles whose bits are counted together
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, width: int = WIDTH) -> int:
    """The fingerprint of ``text``, from all its shingles, repeats included.

    Words are runs without ASCII white space, with A-Z in lower case.  Fewer
    words than ``width`` make one shingle; without words it is zero.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    span = min(width, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:len(words) - span].tolist()]
    hashes = np.fromiter([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, (ends[span - 1:] - 1).tolist())],
                         ">u8", len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SLICE):
        ones += np.unpackbits(hashes[at:at + SLICE].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([fingerprint(t.as_py()) for t in batch.column(1)], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "fingerprint"])


def _grid_cells(bits: Column) -> tuple[Column, Column]:
    """The cells of both halves of a fingerprint, and the neighbours of those
    whose sum is even.  A cell's number holds a count in every two of its
    lower 32 bits; the bit above tells the halves apart."""
    halves = [F.shiftrightunsigned(bits, 32), bits.bitwiseAND(F.lit(0xFFFFFFFF))]
    cells = [half - F.shiftright(half, 1).bitwiseAND(F.lit(0x55555555)) + F.lit(k << 32) for k, half in enumerate(halves)]
    near = []
    for cell, half in zip(cells, halves):
        even = F.bit_count(half) % 2 == 0
        for k in range(0, 32, 2):
            count = F.shiftright(cell, k).bitwiseAND(F.lit(3))
            near += [F.when(even & (count < 2), cell + F.lit(1 << k)), F.when(even & (count > 0), cell - F.lit(1 << k))]
    return F.array(*cells), F.array(*near)


def crowd_links(members: DataFrame) -> DataFrame:
    """Links (a, b) that connect the same ``members`` (id, bits) as all pairs at
    three or fewer differing bits would.

    For such a pair there is a value at most one bit from the one and two from
    the other.  Every value chooses one member at most one bit away, and every
    member within two bits of the value is linked to it; they differ in three
    bits at most.  The work is proportional to the number of members.
    """
    def flipped(place: str) -> Column:  # place 64 leaves all bits as they are
        return F.expr(f"bits ^ if({place} < 64, shiftleft(1L, {place}), 0L)").alias("bits")

    one = (members.select("id", "bits", F.explode(F.sequence(F.lit(0), F.lit(64))).alias("k"))
           .select("id", flipped("k"), "k"))
    two = (one.select("id", "bits", F.explode(F.sequence(F.least(F.col("k") + 1, F.lit(64)), F.lit(64))).alias("k"))
           .select(F.col("id").alias("a"), flipped("k")))
    chosen = one.groupBy("bits").agg(F.min("id").alias("b"))
    return two.join(chosen, "bits").filter("a != b").select("a", "b").distinct()


def near_links(points: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all ``points`` (id, bits) whose bits differ in
    ``BITS`` or fewer places.  Bits must not repeat."""
    own, near = _grid_cells(F.col("bits"))
    own = points.select("id", "bits", F.explode(own).alias("cell"))
    meeting = own.union(points.select("id", "bits", F.explode(near).alias("cell")).filter("cell is not null"))
    crowded = store_table(own.groupBy("cell").count().filter(F.col("count") > crowd).select("cell"), "crowded")
    pairs = (own.join(crowded, "cell", "left_anti").toDF("cell", "a", "first")
             .join(meeting.toDF("b", "second", "cell"), "cell")
             .filter((F.bit_count(F.col("first").bitwiseXOR(F.col("second"))) <= BITS) & (F.col("a") != F.col("b")))
             .select("a", "b"))
    if crowded.isEmpty():
        return pairs
    return pairs.union(crowd_links(meeting.join(crowded, "cell", "left_semi").select("id", "bits").distinct()))


def simhash_duplicates(docs: DataFrame, width: int = WIDTH, crowd: int = CROWD) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents are linked when their fingerprints differ in ``BITS`` or fewer
    places; ``component_id`` is the smallest doc_id that links reach, the
    document's own included.  Null, empty and blank texts have fingerprint
    zero and are linked like any other.  Rows that repeat a doc_id are returned
    as often as they came and link whatever their texts are like.  A null
    doc_id links nothing and has a null component.
    """
    rows = in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = store_table(rows.mapInArrow(_fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    known = found.filter("doc_id is not null").distinct()
    points = store_table(known.groupBy(F.col("fingerprint").alias("bits")).agg(F.min("doc_id").alias("id")), "points")
    same = known.join(points, known.fingerprint == points.bits).filter("doc_id != id").select(
        F.col("doc_id").alias("a"), F.col("id").alias("b"))
    linked = connected_components(near_links(points, crowd).union(same))
    return (found.join(linked, found.doc_id == linked.node, "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.coalesce("component", "doc_id").alias("component_id")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and their groups."""
    return simhash_duplicates(read_table(spark, folder, "documents"))
