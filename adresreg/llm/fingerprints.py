"""Document fingerprints that add up over paragraphs.

Every paragraph (a line of the text) is hashed to a wide vector of 16-bit
lanes, and a document's fingerprint is the sum of its paragraphs' vectors
modulo 2**16.  The order of paragraphs doesn't matter, and adding or removing
one is an addition or subtraction.

The first lanes are a digest of the paragraph, so that different multisets of
paragraphs differ.  The others count the paragraph's 16-byte windows with
random signs, and in short paragraphs, which have few or none of those, also the
3-byte windows: the squared length of two fingerprints' difference estimates how
many windows the documents do not share.  Only empty paragraphs have no window.  A window that occurs over 32,767
times in a document wraps around and distorts the estimate, not the equality.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adresreg.llm.tables import read_table

DIGEST = 16    # lanes that tell paragraphs apart
COUNTS = 256   # lanes that measure likeness
WINDOW = 16
SHORT = 32     # bytes from which on a line has enough windows


def _signed_counts(mixed: np.ndarray) -> np.ndarray:
    bins = np.bincount((mixed >> np.uint64(55)).astype(np.int64), minlength=2 * COUNTS)
    return bins[::2] - bins[1::2]


def _short_line_counts(data: bytes) -> np.ndarray:
    """Signed counts of the 3 bytes up to each byte of short lines; line breaks
    stand for bytes before the line."""
    text = np.frombuffer(data, np.uint8)
    lengths = np.diff(np.concatenate([[-1], np.flatnonzero(text == 10), [len(text)]])) - 1
    if not np.any((lengths > 0) & (lengths < SHORT)):
        return np.zeros(COUNTS, np.int64)
    at = np.flatnonzero(np.repeat(lengths < SHORT, lengths + 1)[:-1] & (text != 10))
    padded = np.concatenate([np.full(2, 10, np.uint8), text]).astype(np.uint64)
    first, second, third = padded[at], padded[at + 1], padded[at + 2]
    first[second == 10] = 10
    words = first << np.uint64(16) | second << np.uint64(8) | third
    mixed = (words + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return _signed_counts((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93))


def _window_counts(data: bytes) -> np.ndarray:
    """Signed counts of the windows that lie within one line."""
    size = len(data) - WINDOW + 1
    if size <= 0:
        return np.zeros(COUNTS, np.int64)
    words = np.empty(len(data) - 7, np.uint64)  # the 8 bytes from every position
    for k in range(min(8, len(words))):
        words[k::8] = np.frombuffer(data, "<u8", len(words[k::8]), k)
    mixed = words[:size] * np.uint64(0x9E3779B97F4A7C15) + words[8:8 + size] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    lines = np.cumsum(np.frombuffer(data, np.uint8) == 10)
    if lines[-1]:
        before = np.concatenate([[0], lines[:size - 1]])
        mixed = mixed[lines[WINDOW - 1:] == before]
    return _signed_counts(mixed)


def fingerprint(text: str) -> np.ndarray:
    """The sum of the vectors of ``text``'s lines; zero for an empty text."""
    return sum_lines(text) if text else np.zeros(DIGEST + COUNTS, np.uint16)


def sum_lines(lines: str) -> np.ndarray:
    """The sum of the vectors of one or more lines, which may be empty."""
    data = lines.encode()
    digests = b"".join(xxhash.xxh3_128_digest(p) + xxhash.xxh3_128_digest(p, 1) for p in data.split(b"\n"))
    exact = np.frombuffer(digests, "<u2").reshape(-1, DIGEST).sum(axis=0)
    return np.concatenate([exact, _window_counts(data) + _short_line_counts(data)]).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of windows that two documents have in common, from
    0 to 1; equal fingerprints have 1."""
    if np.array_equal(a, b):
        return 1.0
    x, y, d = (v[DIGEST:].astype(np.int16).astype(float) for v in (a, b, a - b))
    total = x @ x + y @ y
    return float(min(1.0, max(0.0, 1 - d @ d / total))) if total else 0.0


def replace_end(text: str, other: str) -> tuple[str, str, str]:
    """``text`` with its last quarter replaced by the start of ``other``, and
    the lines, old and new, from the one in which the change begins."""
    quarter = len(text) // 4
    edited = text[:len(text) - quarter] + other[:quarter]
    line = text.rfind("\n", 0, len(text) - quarter) + 1
    return edited, text[line:], edited[line:]


def _code(vector: np.ndarray) -> str:
    return base64.b64encode(vector.astype("<u2").tobytes()).decode()


OUTPUT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document against its edited text and the row that follows it."""
    last = None  # (bucket, doc_id, text, fingerprint)
    for batch in batches:
        rows = []
        for bucket, ahead, doc_id, text in zip(*(batch.column(k) for k in range(4))):
            bucket, text = bucket.as_py(), text.as_py() or ""
            if last is None and ahead.as_py():
                continue  # a further copy of the row ahead
            own = fingerprint(text)
            if last is not None:
                _, last_id, before, vector = last
                edited, old, new = replace_end(before, text)
                if not before or not edited:
                    changed = fingerprint(edited)
                else:
                    changed = vector if old == new else vector - sum_lines(old) + sum_lines(new)
                rows.append((last_id, len(before), hashlib.sha256(edited.encode()).hexdigest(), _code(vector),
                             _code(changed), likeness(vector, changed), likeness(vector, own)))
            last = None if ahead.as_py() else (bucket, doc_id.as_py(), text, own)
        if rows:
            names = [f.split()[0] for f in OUTPUT.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 2)],
                names=names)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Every document's fingerprint beside that of its edited text, whose last
    quarter is the start of the next document by doc_id (the last one's: the
    first).

    Null texts count as empty.  Rows without doc_id come first; rows with equal
    doc_id follow each other by text.

    The documents are cut into runs of neighbouring ids, and the first document
    of a run is also sent to the end of the run before it.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    keyed = rows.withColumn("key", F.coalesce("doc_id", F.lit(-2**63)))
    cuts = sorted(set(keyed.approxQuantile("key", [k / parts for k in range(1, parts)], 0.1 / parts)))
    places = F.array(*map(F.lit, cuts)) if cuts else F.expr("array(cast(null as double))")
    bucket = F.size(F.filter(places, lambda c: c <= F.col("key").cast("double")))
    placed = keyed.withColumn("bucket", bucket)
    firsts = sorted(placed.groupBy("bucket").agg(F.min("key").alias("key")).collect())  # one row per run
    if not firsts:
        return spark.createDataFrame([], OUTPUT)
    before = F.create_map(*(F.lit(x) for k, f in enumerate(firsts) for x in (f.key, firsts[k - 1].bucket)))
    here = F.struct(F.col("bucket"), F.lit(False).alias("ahead"))
    runs = F.when(F.col("key").isin([f.key for f in firsts]),
                  F.array(here, F.struct(F.element_at(before, F.col("key")).alias("bucket"), F.lit(True).alias("ahead")))
                  ).otherwise(F.array(here))
    return (placed.withColumn("run", F.explode(runs))
            .select("run.bucket", "run.ahead", "doc_id", "text")
            .repartitionByRange(parts, "bucket").sortWithinPartitions("bucket", "ahead", "doc_id", "text")
            .mapInArrow(_compare, OUTPUT))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_with_edits(read_table(spark, folder, "documents"))
