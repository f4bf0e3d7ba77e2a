"""Mixing sources to target weights.

The words of each source are packed into blocks of fixed length.  The mix is a
row of slots, one block each, in shards of fixed size.  Every shard draws how
many of its slots each source fills, so that the draws of all shards add up to
the source's target.  A source's slots are numbered over all shards, and a
pseudorandom permutation of its block indexes, another one for each pass over
the source, says which block a slot holds.  Blocks are joined by that index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adresreg.llm.tables import read_table, store_table

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 32             # words in a block
LONG_BLOCK = 1024      # the same where the texts are trained on, so that they stay in one piece
SHARD = 65_536         # slots in a shard
PARTS = 4096           # pieces into which the documents of a source are dealt before they are packed
WEIGHTS = (5, 2, 1)    # of the sources in code point order, repeating
SHARE = 1.5            # words in the mix for every word there is
MOST = 2               # times that a source may be used


def source_targets(sizes: list[int], weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> list[float]:
    """Words that each source contributes: its weight's part of ``share`` times
    all words, but at most ``most`` times its own; the others share the rest."""
    targets = [0.0] * len(sizes)
    rest = share * sum(sizes)
    free = {k: weights[k % len(weights)] for k in range(len(sizes))}
    while free:
        unit = rest / sum(free.values())
        full = [k for k, w in free.items() if unit * w > most * sizes[k]]
        for k in full or free:
            targets[k] = float(most * sizes[k]) if full else unit * free[k]
        if not full:
            break
        for k in full:
            rest -= targets[k]
            del free[k]
    return targets


def _draw(rng: np.random.Generator, counts: np.ndarray, n: int) -> np.ndarray:
    """``n`` of the slots that ``counts`` gives per source, drawn at random; of
    over a billion slots, where chance no longer shows, each source's part."""
    total = int(counts.sum())
    if total < 1_000_000_000:
        return rng.multivariate_hypergeometric(counts, n, method="marginals")
    part = counts * n // total
    for k in np.argsort(part - counts * (n / total), kind="stable")[:n - int(part.sum())]:
        part[k] += 1
    return part


def shard_slots(slots: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each source before ``shard`` and in it.

    The slots are dealt to the two halves of the shards, then to the halves of
    a half, down to one shard, so that every shard finds its own counts alone
    and all of them add up.
    """
    low, high, before, inside = 0, shards, np.zeros_like(slots), slots
    while high - low > 1:
        middle = (low + high) // 2
        left = _draw(np.random.default_rng([seed, low, high]), inside, (middle - low) * SHARD)
        if shard < middle:
            high, inside = middle, left
        else:
            low, before, inside = middle, before + left, inside - left
    return before, inside


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0 .. ``size`` - 1, applied to ``index``.

    Four Feistel rounds permute the next power of four; positions that leave
    the range are permuted again until they are back.
    """
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            x = (right + np.uint64((key * 4 + turn) & 0xFFFFFFFF)) * np.uint64(0x9E3779B97F4A7C15)
            x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((x >> np.uint64(32)) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _fill_shards(slots: np.ndarray, blocks: np.ndarray, shards: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (x for b in batches for x in b.column(0).to_pylist()):
            before, inside = shard_slots(slots, shards, shard, seed)
            source = np.repeat(np.arange(len(slots)), inside)
            block = np.empty(len(source), np.int64)
            at = 0
            for s in np.flatnonzero(inside):
                turn, index = np.divmod(np.arange(before[s], before[s] + inside[s]), blocks[s])
                for t in np.unique(turn):
                    block[at:at + inside[s]][turn == t] = permuted(index[turn == t], int(blocks[s]), hash((seed, int(s), int(t))))
                at += inside[s]
            place = np.random.default_rng([seed, shard]).permutation(len(source))
            yield pa.RecordBatch.from_pydict({"shard": np.full(len(source), shard), "place": place,
                                              "rank": source, "block": block})

    return run


def mix_sources(docs: DataFrame, seed: int = 1, row: str | None = None, block_words: int = BLOCK) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The mix of all ``docs``: (rows, pieces, slots).

    ``rows`` has every document with a row number (row), its source's rank,
    size and target.  ``pieces`` says which words of it lie in which block:
    (row, rank, block, first, words).  ``slots`` is the mix: (shard, place,
    rank, block).  A null text has no words; null is a source of its own.
    ``row`` names a column that numbers the documents already.  A source with
    words fills one slot at least.
    """
    spark = docs.sparkSession
    sized = store_table(
        docs.select((F.col(row) if row else F.monotonically_increasing_id()).alias("row"), "doc_id", F.col("source").cast("string").alias("source"),
                    F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))), "sizes")
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("words"))
    found = parts.groupBy("source").agg(F.sum("words").alias("words")).collect()  # one row per source
    sources = sorted((f.source is None, f.source or "", f.words) for f in found)
    sizes = [s[2] for s in sources]
    targets = source_targets(sizes)
    blocks = np.array([-(-n // block_words) for n in sizes], np.int64)
    slots = np.array([min(max(1, round(t / n * b)), MOST * b) if n else 0 for t, n, b in zip(targets, sizes, blocks)], np.int64)

    ranks = spark.createDataFrame(
        [(None if s[0] else s[1], k, s[2], t) for k, (s, t) in enumerate(zip(sources, targets))],
        "source string, rank long, source_size long, target double").withColumnRenamed("source", "name")
    in_source = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(F.col("source").alias("in_source"), F.col("part").alias("in_part"),
                          F.coalesce(F.sum("words").over(in_source), F.lit(0)).alias("before"))
    in_part = Window.partitionBy("source", "part").orderBy("doc_id", "size", "row").rowsBetween(
        Window.unboundedPreceding, -1)
    rows = (sized.withColumn("start", F.coalesce(F.sum("size").over(in_part), F.lit(0)))
            .join(before, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("part") == F.col("in_part")))
            .join(ranks, F.col("source").eqNullSafe(F.col("name")))
            .select("row", "doc_id", "size", "rank", "source_size", "target", (F.col("start") + F.col("before")).alias("start")))
    block = F.col("block")
    end = F.col("start") + F.col("size")
    pieces = (rows.filter("size > 0")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))))
              .withColumn("from", F.greatest("start", block * block_words))
              .select("row", "rank", "block", (F.col("from") - F.col("start")).alias("first"),
                      (F.least(end, (block + 1) * block_words) - F.col("from")).alias("words")))
    shards = -(-int(slots.sum()) // SHARD)
    # As a table its size is known, so the planner won't broadcast it.
    filled = store_table(spark.range(0, shards, 1, max(1, shards)).mapInArrow(
        _fill_shards(slots, blocks, shards, seed), "shard long, place long, rank long, block long"), "mix")
    return rows, pieces, filled


def _taken_pieces(pieces: DataFrame, slots: DataFrame) -> DataFrame:
    times = slots.groupBy("rank", "block").agg(F.count("*").alias("times"))
    return pieces.join(times, ["rank", "block"])


def mix_report(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every document: its
    words, its source's words and target, and how many words the mix takes."""
    rows, pieces, slots = mix_sources(docs)
    taken = _taken_pieces(pieces, slots).groupBy("row").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    return rows.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def cut_words(text: str, taken: list[tuple[int, int]]) -> str:
    """The given runs (first word, number of words) of ``text`` with the white
    space inside them; runs that don't touch are joined by a line break."""
    places = [(m.start(), m.end()) for m in re.finditer(WORD, text)]
    runs: list[list[int]] = []
    for first, words in sorted(taken):
        if runs and runs[-1][1] == first:
            runs[-1][1] += words
        else:
            runs.append([first, first + words])
    if runs == [[0, len(places)]]:
        return text
    return "\n".join(text[places[a][0]:places[b - 1][1]] for a, b in runs)


def mixed_documents(docs: DataFrame, block_words: int = BLOCK) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    A document appears once with the blocks that the mix takes, and again with
    those that it takes a second time.  Documents without any such block, and
    those without words, are left out.  The longer the blocks, the more documents
    are taken whole.
    """
    numbered = store_table(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    rows, pieces, slots = mix_sources(numbered, row="_row", block_words=block_words)
    copies = (_taken_pieces(pieces, slots).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times"))))
              .groupBy("row", "_copy").agg(F.sum("words").alias("_words"), F.collect_list(F.struct("first", "words")).alias("_runs"))
              .join(rows.select("row", F.col("size").alias("_size")), "row")
              .select(F.col("row").alias("_row"), "_words", "_size", "_runs"))

    @F.udf("string")
    def cut(text, runs):
        return None if text is None else cut_words(text, [(r["first"], r["words"]) for r in runs])

    # Texts taken whole are not handed to Python, and the mix is not stored a second time.
    whole = F.col("_words") == F.col("_size")
    mixed = numbered.join(copies, "_row").withColumn("_part", cut(F.when(~whole, F.col("text")), F.when(~whole, F.col("_runs"))))
    new = {"text": F.when(whole, F.col("text")).otherwise(F.col("_part"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(whole, F.col("n_chars")).otherwise(F.length("_part").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*(new.get(name, F.col(f"`{name}`")).alias(name) for name in docs.columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How the mix uses every document."""
    return mix_report(read_table(spark, folder, "documents"))
