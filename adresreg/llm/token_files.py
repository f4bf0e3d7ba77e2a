"""Token ids of documents in Arrow files of equal-length sequences.

Documents are encoded in ascending doc_id order and their ids joined into one
stream, which is cut into sequences of fixed length.  A file holds record
batches with two fixed-size lists, the ids and a mask that is false where the
last sequence is padded, so any sequence is read without copying or decoding.
A second small file lists where every document starts.
"""

from __future__ import annotations

import functools
import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adresreg.llm.tables import read_table
from adresreg.llm.words import WordMemory
from adresreg.session import new_run_dir, qualified

SEQUENCE = 2048   # ids in a sequence
BATCH = 64        # sequences in a record batch
END_ID = 1        # closes every document
PLACES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


@functools.lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordMemory:
    """Maps a word's UTF-8 bytes to its ids as little-endian 16- or 32-bit integers.

    The tokenizer must split at white space, so that a text's ids are those
    of its words in turn; it must also split between a letter and a full stop
    or comma, as those that group letters do.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    code = id_code(tokenizer.get_vocab_size())

    def encode(word: bytes) -> bytes:
        if word[-1:] in b".," and word[-2:-1].isalpha():
            return memory[word[:-1]] + memory[word[-1:]]
        return array(code, tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()

    memory = WordMemory(encode, 1_000_000)
    memory.end = array(code, [END_ID]).tobytes()
    memory.dtype = np.dtype(f"<u{array(code).itemsize}")
    return memory


def id_code(vocabulary: int) -> str:
    """The array type that holds every id of a vocabulary."""
    return "H" if vocabulary <= 1 << 16 else "I"


class TokenWriter:
    """Cuts a stream of ids into the sequences of one file."""

    def __init__(self, store: fs.FileSystem, path: str, dtype: np.dtype):
        self.dtype, self.held, self.size = dtype, [], 0
        kind = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("ids", pa.list_(kind, SEQUENCE)), ("mask", pa.list_(pa.bool_(), SEQUENCE))])
        self.sink = store.open_output_stream(path)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: bytes) -> None:
        self.held.append(ids)
        self.size += len(ids)
        if self.size >= BATCH * SEQUENCE * self.dtype.itemsize:
            self._write(BATCH * SEQUENCE)

    def _write(self, unit: int, last: bool = False) -> None:
        stream = np.frombuffer(b"".join(self.held), self.dtype)
        whole = len(stream) if last else len(stream) // unit * unit
        for at in range(0, whole, BATCH * SEQUENCE):
            ids = stream[at:min(at + BATCH * SEQUENCE, whole)]
            padded = np.zeros(-(-len(ids) // SEQUENCE) * SEQUENCE, self.dtype)
            padded[:len(ids)] = ids
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), SEQUENCE)
                     for x in (padded, np.arange(len(padded)) < len(ids))]
            self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))
        rest = stream[whole:].tobytes()
        self.held, self.size = [rest], len(rest)

    def close(self) -> None:
        self._write(SEQUENCE, last=True)
        self.file.close()
        self.sink.close()


class TokenFile:
    """Random access to a file's sequences and documents."""

    def __init__(self, uri: str):
        store, path = fs.FileSystem.from_uri(uri)
        local = isinstance(store, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))
        self.places = pa.ipc.open_file(store.open_input_file(f"{path}.places")).read_all()
        self._batch = (-1, None)

    def sequence(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of sequence ``k``."""
        batch = self.file.get_batch(k // BATCH)
        ids = batch.column(0).values.slice(batch.column(0).offset + k % BATCH * SEQUENCE, SEQUENCE)
        mask = batch.column(1).values.slice(batch.column(1).offset + k % BATCH * SEQUENCE, SEQUENCE)
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids of the stream from position ``start``."""
        parts, unit = [], BATCH * SEQUENCE
        while count:
            k = start // unit
            if self._batch[0] != k:
                self._batch = (k, self.file.get_batch(k).column(0).values.to_numpy())
            part = self._batch[1][start % unit:start % unit + count]
            parts.append(part)
            start, count = start + len(part), count - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str) -> list[tuple[str, int]]:
    """Encode every text and write the ids under ``folder``, a path that all
    executors share; returns each file's URI and number of ids, in order.

    A null or empty text has only the end id.  Rows without doc_id come first;
    rows with equal doc_id follow each other by text.  A task that runs again
    writes a new file, and only files of successful tasks are returned.
    """
    target = qualified(docs.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_json)
        store, path = fs.FileSystem.from_uri(target)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}.arrow"
        out, start = None, 0
        for batch in batches:
            if out is None and batch.num_rows:
                store.create_dir(path, recursive=True)
                out = TokenWriter(store, f"{path}/{name}", encode.dtype)
                index_sink = store.open_output_stream(f"{path}/{name}.places")
                index = pa.ipc.new_file(index_sink, PLACES)
            counts = []
            for text in batch.column(1):
                ids = b"".join(map(encode.__getitem__, (text.as_py() or "").encode().split())) + encode.end
                out.add(ids)
                counts.append(len(ids) // encode.dtype.itemsize)
                encode.trim()
            if counts:
                starts = start + np.cumsum([0, *counts[:-1]])
                index.write_batch(pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(starts, pa.int64()), pa.array(counts, pa.int64())], schema=PLACES))
                start += sum(counts)
        if out is not None:
            for x in (out, index, index_sink):
                x.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "uri": [f"{target}/{name}"], "n_ids": [start]})

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    files = ordered.mapInArrow(write, "part long, uri string, n_ids long").collect()  # one row per file
    return [(f.uri, f.n_ids) for f in sorted(files)]


def read_token_files(spark: SparkSession, files: list[tuple[str, int]]) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in ``files``;
    ``start`` counts the ids of all documents before it."""
    starts = accumulate((n for _, n in files), initial=0)
    listed = spark.createDataFrame([(uri, at) for (uri, _), at in zip(files, starts)], "uri string, at long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, at in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = TokenFile(uri)
                for places in tokens.places.to_batches():
                    sums = [zlib.crc32(tokens.ids(start, n).astype("<u4"))
                            for start, n in zip(places.column(1).to_pylist(), places.column(2).to_pylist())]
                    yield pa.RecordBatch.from_arrays(
                        [places.column(0), pa.array(places.column(1).to_numpy() + at), places.column(2),
                         pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (listed.repartition(max(1, len(files)))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, then report them from those files.

    ``tokenizer`` is a tokenizers JSON file; the default lies in TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    files = write_token_files(read_table(spark, folder, "documents"), tokenizer_json, new_run_dir(spark, "tokens"))
    return read_token_files(spark, files)
