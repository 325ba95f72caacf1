"""Token ids on disk: Arrow files of equal-length sequences that training jobs map into memory.

Each file holds record batches with three columns. ``ids`` has ``length``
token ids a row, ``tokens`` a bit for each of them (0: padding at the file's
end) and ``ends`` a bit for each (1: a document's last token), as fixed-size
lists; ``documents`` names the documents that end in the row.
"""

from __future__ import annotations

import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventflow.llm.bpe import SPLIT, byte_letters, read_definition
from eventflow.llm.common import map_texts, partitions, shared_folder, text_slices
from eventflow.sources.tables import read_table

KNOWN_PARTS = 800_000
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
BATCH_TOKENS = 1 << 21


class WordIds(dict):
    """Token ids, as bytes, of what follows a space, by a byte-level BPE tokenizer; something new goes through its merges.

    No word that merges stay within goes on after a space that a letter, digit
    or sign follows, so texts are cut there and each part is worked out once.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = self.tokenizer.model
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kind = id_type(self.tokenizer.get_vocab_size())
        self.signs = {sign: self.merged(sign) for sign in ".,;:!?\n"}  # after letters, each is a word of its own

    def pack(self, ids: list[int]) -> bytes:
        return array("H" if self.kind.itemsize == 2 else "I", ids).tobytes()

    def merged(self, word: str) -> bytes:
        """The ids of a text that is a single word."""
        return self.pack([token.id for token in self.merges.tokenize(word.encode().decode("latin-1").translate(self.letters))])

    def words(self, text: str) -> bytes:
        return b"".join([self.merged(word) for word in SPLIT.findall(text)])

    def __missing__(self, part: str) -> bytes:
        if len(self) >= KNOWN_PARTS:
            self.clear()
        last = part[-1:]
        if part.isalpha():
            found = self.merged(" " + part)
        elif last not in self.signs or not part[:-1].isalpha():
            found = self.words(" " + part)
        else:
            found = self[part[:-1]] + self.signs[last]
        self[part] = found
        return found

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if LOOSE_SPACE.search(text):
            return self.words(text)
        first, *parts = text.split(" ")
        return self.words(first) + b"".join([self[part] for part in parts])


@lru_cache(1)
def word_ids(definition: str) -> WordIds:
    """One for all tasks of a Python worker, which thus works out common parts once."""
    return WordIds(definition)


def id_type(vocabulary: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def sequence_schema(length: int, kind: np.dtype) -> pa.Schema:
    bits = pa.list_(pa.uint8(), length // 8)
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("tokens", bits), ("ends", bits), ("documents", pa.list_(pa.int64()))])


def sequence_batch(ids: np.ndarray, ends: np.ndarray, documents: list[int | None], length: int) -> pa.RecordBatch:
    """Rows of ``length`` ids each, the last one padded; ``ends`` are the places of the documents' last tokens."""
    rows = -(-len(ids) // length)
    flags = np.zeros((2, rows * length), bool)
    flags[0, : len(ids)] = True
    flags[1, ends] = True
    padded = np.zeros(rows * length, ids.dtype)
    padded[: len(ids)] = ids
    bits = [pa.FixedSizeListArray.from_arrays(pa.array(np.packbits(f, bitorder="little")), length // 8) for f in flags]
    cuts = np.searchsorted(ends, np.arange(rows + 1) * length).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.FixedSizeListArray.from_arrays(pa.array(padded), length), *bits,
         pa.ListArray.from_arrays(pa.array(cuts), pa.array(documents, pa.int64()))], schema=sequence_schema(length, ids.dtype))


def write_sequences(documents: Iterator[tuple[int | None, np.ndarray]], path: str, length: int, kind: np.dtype) -> int:
    """Write ``(doc_id, ids)`` one after another to one file; how many ids that were."""
    filesystem, target = fs.FileSystem.from_uri(path)
    filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
    held, ends, names, waiting, total = [], [], [], 0, 0
    with filesystem.open_output_stream(target) as out, pa.ipc.new_file(out, sequence_schema(length, kind)) as writer:
        def flush(whole: int) -> None:
            nonlocal held, ends, names, waiting
            ids, done = np.concatenate(held), int(np.searchsorted(ends, whole))
            writer.write_batch(sequence_batch(ids[:whole], np.array(ends[:done], np.int64), names[:done], length))
            held, ends, names, waiting = [ids[whole:]], [e - whole for e in ends[done:]], names[done:], len(ids) - whole

        for doc_id, ids in documents:
            held.append(ids)
            waiting, total = waiting + len(ids), total + len(ids)
            ends.append(waiting - 1)
            names.append(doc_id)
            if waiting >= BATCH_TOKENS:
                flush(waiting // length * length)
        if waiting:
            flush(waiting)
    return total


def write_token_files(docs: DataFrame, folder: str, definition: str, length: int = 2048, end_id: int = 0) -> None:
    """Encode ``docs (doc_id, text)`` and write the ids, in order of ``doc_id``, to Arrow files under a new ``folder``.

    ``end_id`` follows each document. Sequences have ``length`` ids, a multiple
    of 8, and run on from one document to the next; only each file's last one
    is padded. The order of rows with the same ``doc_id`` follows a hash of
    their text; null ids come first, null and empty texts give the end id
    alone, other columns are ignored. ``folder/index`` lists the files of
    finished tasks, so what a lost or repeated task left behind is never read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches):
        words = word_ids(sent.value)
        end = np.array([end_id], words.kind).tobytes()

        def documents():
            for batch in text_slices(batches):
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    yield doc_id, np.frombuffer(words.encode(text or "") + end, words.kind)

        part = TaskContext.get().partitionId()
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.arrow"
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_ids": [write_sequences(documents(), path, length, words.kind)]})

    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    dealt = rows.repartitionByRange(partitions(docs.sparkSession), *order).sortWithinPartitions(*order)
    map_texts(dealt, run, "part long, path string, n_ids long").write.parquet(f"{folder}/index")


def open_sequences(path: str) -> pa.ipc.RecordBatchFileReader:
    """A token file, local ones mapped into memory: any batch is there at once, without copies."""
    filesystem, target = fs.FileSystem.from_uri(path)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.ipc.open_file(pa.memory_map(target))
    return pa.ipc.open_file(filesystem.open_input_file(target))


def sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of a batch, a row for each sequence, with the packed bits of its tokens and ends; all without copies."""
    return tuple(batch.column(c).flatten().to_numpy().reshape(batch.num_rows, -1) for c in ("ids", "tokens", "ends"))


def stored_documents(path: str, start: int) -> Iterator[pa.RecordBatch]:
    """``(doc_id, start, ids)`` of a file whose first id is number ``start`` of all."""
    reader, held = open_sequences(path), []
    for k in range(reader.num_record_batches):
        batch = reader.get_batch(k)
        ids, tokens, ends = (a.reshape(-1) for a in sequences(batch))
        n_ids = int(np.bitwise_count(tokens).sum())
        cuts = np.flatnonzero(np.unpackbits(ends, bitorder="little")) + 1
        if len(cuts):
            before = sum(map(len, held))
            wide = np.concatenate([*held, ids[: cuts[-1]]]).astype("<u4")
            edges = np.append(0, cuts + before)
            held = []
            yield pa.RecordBatch.from_arrays(
                [batch.column("documents").flatten(), pa.array(start + edges[:-1]),
                 pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(wide)])],
                ["doc_id", "start", "ids"])
            start += int(edges[-1])
        held.append(ids[int(cuts[-1]) if len(cuts) else 0: n_ids])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document: how many ids stand before it in all files, and its own, end id included.

    ``ids`` are little-endian unsigned 32-bit integers in a row. The files'
    sizes, one small row a file, are added up before the files are read in parallel.
    """
    files = sorted(spark.read.parquet(f"{folder}/index").collect(), key=lambda f: f["part"])
    starts = np.append(0, np.cumsum([f["n_ids"] for f in files])).tolist()
    frame = spark.createDataFrame([(f["path"], start) for f, start in zip(files, starts)], "path string, start long")

    def run(batches):
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                yield from stored_documents(path, start)

    return frame.repartition(max(1, len(files))).mapInArrow(run, "doc_id long, start long, ids binary")


def stored_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids stand in the token files written from all documents, with their checksum."""
    folder = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, tables_dir, "documents"), folder, read_definition())
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
