"""Ranked search over all documents for many queries at once.

``write_index`` cuts the documents into blocks and keeps, for every term of a
block, which documents hold it and how often.  Every block is then searched for
a group of queries by itself, and the best of all blocks are merged.

Within a block, a posting's impact is what it adds to a score.  A sparse table
over the impacts tells the largest one of any stretch of a posting list at once.
Their sum over a query's terms bounds the score of every document in an interval;
for a single document it is the score.  The search always goes on with the
intervals of highest bound and splits them at their document of maximum impact,
until no interval can still hold one of the best.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adresreg.llm.tables import in_small_batches, read_table, store_table

BEST = 50
BLOCK_DOCS = 8192             # documents and postings of a block
BLOCK_POSTINGS = 1_000_000
GROUP_QUERIES = 256           # queries that are searched together
WAVE = 64                     # intervals that are split together
LEAF = 64                     # documents in an interval that is scored, not split
HEADER = ""                   # no term is empty: a block's documents and their lengths stand under this one

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# For UTF-8 bytes: A-Z in lower case, other ASCII characters than letters and digits as spaces.
FOLD = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
INDEX = pa.schema([("block", pa.int64()), ("term", pa.string()), ("docs", pa.binary()), ("counts", pa.binary()),
                   ("n", pa.int64()), ("length", pa.int64())])


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of the documents (doc_id, text) in ``batches``."""
    ids, lengths, postings, held = [], [], defaultdict(list), 0
    block = TaskContext.get().partitionId() << 32

    def close() -> pa.RecordBatch:
        pairs = [np.array(found, np.uint32) for found in postings.values()]
        sizes = np.array(lengths, np.int64)
        return pa.RecordBatch.from_arrays([
            pa.array([block] * (len(pairs) + 1), pa.int64()),
            pa.array([HEADER, *(term.decode() for term in postings)]),
            pa.array([np.array(ids, np.int64).tobytes(), *(p[::2].astype(np.uint16).tobytes() for p in pairs)], pa.binary()),
            pa.array([sizes.tobytes(), *(p[1::2].tobytes() for p in pairs)], pa.binary()),
            pa.array([int((sizes > 0).sum()), *(len(p) // 2 for p in pairs)], pa.int64()),
            pa.array([int(sizes.sum()), *([None] * len(pairs))], pa.int64())], schema=INDEX)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = (text.as_py() or "").encode().translate(FOLD).split()
            counts = defaultdict(int)
            for word in words:
                counts[word] += 1
            for word, count in counts.items():
                postings[word] += (len(ids), count)
            ids.append(doc_id)
            lengths.append(len(words))
            held += len(counts)
            if len(ids) == BLOCK_DOCS or held >= BLOCK_POSTINGS:
                yield close()
                ids, lengths, postings, held = [], [], defaultdict(list), 0
                block += 1
    if ids:
        yield close()


def write_index(docs: DataFrame) -> DataFrame:
    """The index of ``docs`` (doc_id, text), a row for every term of a block."""
    rows = in_small_batches(docs).filter("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return store_table(rows.mapInArrow(
        _index_batches, "block long, term string, docs binary, counts binary, n long, length long"), "term-index")


class ImpactLists:
    """The posting lists of a block, one after the other, with a sparse table
    for the place of the largest impact in any stretch of a list."""

    def __init__(self, lists: list[tuple[np.ndarray, np.ndarray]], documents: int):
        self.documents = documents
        self.docs = np.concatenate([docs for docs, _ in lists]).astype(np.int64)
        self.impact = np.concatenate([impact for _, impact in lists])
        sizes = [len(docs) for docs, _ in lists]
        self.keys = np.repeat(np.arange(len(lists)) * documents, sizes) + self.docs
        places = np.arange(len(self.docs), dtype=np.int32)
        self.table = [places]
        for level in range(max(sizes).bit_length() - 1):
            left, right = self.table[-1][:-(1 << level)], self.table[-1][1 << level:]
            self.table.append(np.where(self.impact[left] >= self.impact[right], left, right))

    def stretches(self, lists: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the postings of every list (columns) lie in every interval (rows)."""
        start = lists * self.documents
        return (np.searchsorted(self.keys, start + first[:, None]), np.searchsorted(self.keys, start + end[:, None]))

    def largest(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest impact in every stretch, 0 if it is empty, and its place."""
        place = np.zeros(low.shape, np.int64)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level[level >= 0]):
            at = level == k
            left, right = self.table[k][low[at]], self.table[k][high[at] - (1 << k)]
            place[at] = np.where(self.impact[left] >= self.impact[right], left, right)
        return np.where(level >= 0, self.impact[place], 0), place

    def scores(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents with postings in the stretches and their scores."""
        low, size = low.ravel(), (high - low).ravel()
        places = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
        sums = np.bincount(self.docs[places], self.impact[places], self.documents)  # whole numbers under 2**53
        docs = np.flatnonzero(sums)
        return docs, sums[docs].astype(np.int64)

    def best(self, lists: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents with the ``best`` highest scores over ``lists``, all
        that share the last of them included."""
        first, end = np.array([0]), np.array([self.documents])
        bound = np.array([np.iinfo(np.int64).max])
        docs, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 1
        while len(first):
            order = np.argsort(-bound)
            now, later = order[:WAVE], order[WAVE:]
            small = end[now] - first[now] <= LEAF
            low, high = self.stretches(lists, first[now], end[now])
            found = [(docs, scores), self.scores(low[small], high[small])]
            large, place = now[~small], self.largest(low[~small], high[~small])
            top = place[0].argmax(axis=1) if len(large) else np.empty(0, np.int64)
            cut = self.docs[place[1][np.arange(len(large)), top]]
            cut = np.clip(cut, first[large], end[large] - 1)
            exact = self.largest(*self.stretches(lists, cut, cut + 1))[0].sum(axis=1)
            found.append((cut[exact > 0], exact[exact > 0]))
            docs, scores = (np.concatenate(part) for part in zip(*found))
            if len(scores) >= best:
                least = max(least, np.partition(scores, -best)[-best])
                docs, scores = docs[scores >= least], scores[scores >= least]
            new_first, new_end = np.concatenate([first[large], cut + 1]), np.concatenate([cut, end[large]])
            new_bound = self.largest(*self.stretches(lists, new_first, new_end))[0].sum(axis=1)
            first, end, bound = (np.concatenate([new, old[later]]) for new, old in (
                (new_first, first), (new_end, end), (new_bound, bound)))
            live = bound >= least
            first, end, bound = first[live], end[live], bound[live]
        return docs, scores


def _search_block(documents: int, length: int, best: int):
    """A function that answers a group of queries from one block."""
    def search(rows: pa.Table) -> pa.Table:
        header = rows.filter(pc.equal(rows["term"], HEADER))
        rows = rows.filter(pc.not_equal(rows["term"], HEADER))
        ids = np.frombuffer(header["docs"][0].as_py(), np.int64)
        norm = 20 * (100 - 50 + 50 * np.frombuffer(header["counts"][0].as_py(), np.int64) * documents // max(length, 1))
        lists, queries = [], defaultdict(list)
        for k, row in enumerate(rows.select(["docs", "counts", "weight", "queries"]).to_pylist()):
            docs = np.frombuffer(row["docs"], np.uint16)
            counts = np.frombuffer(row["counts"], np.uint32).astype(np.int64)
            lists.append((docs, row["weight"] * (1_000_000_000 * counts // (1000 * counts + norm[docs]))))
            for query in row["queries"]:
                queries[query].append(k)
        found = []
        if lists:
            impacts = ImpactLists(lists, len(ids))
            for query, own in queries.items():
                docs, scores = impacts.best(np.array(own), best)
                order = np.lexsort((ids[docs], -scores))[:best]
                found.append((np.full(len(order), query), ids[docs[order]], scores[order]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return search


def ranked_search(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents for every query.

    ``queries`` has item_id and text.  A term weighs more the fewer documents
    hold it, and counts less with every repeat and in longer documents.  Equal
    scores are ranked by doc_id.  Null and empty texts have no terms: such
    documents are never found, such queries find nothing.  Texts that share an
    item_id are searched as one query.  Documents without doc_id are left out.
    """
    index = write_index(docs)
    whole = index.filter(F.col("term") == HEADER).agg(F.sum("n"), F.sum("length")).first()
    documents, length = whole[0] or 0, whole[1] or 0

    numbered = store_table(queries.select("item_id").distinct().withColumn("query", F.monotonically_increasing_id()), "queries")
    groups = numbered.count() // GROUP_QUERIES + 1
    numbered = numbered.withColumn("group", F.pmod(F.xxhash64("query"), F.lit(groups)))
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), F.lit(0))
    terms = queries.select(F.col("item_id").alias("item"), F.explode(words).alias("term")).distinct()
    terms = (terms.join(numbered, F.col("item").eqNullSafe(F.col("item_id"))).groupBy("group", "term")
             .agg(F.collect_list("query").alias("queries"))
             .union(numbered.select("group", F.lit(HEADER), F.array().cast("array<long>")).distinct()))
    terms = store_table(terms, "query-terms")
    held = index.join(terms.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n").alias("held"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2.0 * F.col("held") + 1))).alias("weight")
    found = (index.join(terms.join(held, "term").select("term", "group", "queries", weight), "term")
             .select("block", "group", "term", "docs", "counts", "weight", "queries").groupBy("block", "group")
             .applyInArrow(_search_block(documents, length, best), "query long, doc_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= best).join(numbered, "query")
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that rank highest for each benchmark item: where it may have come from."""
    return ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
