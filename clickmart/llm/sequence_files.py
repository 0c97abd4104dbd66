"""Token ids in Arrow files, as sequences of equal length.

Documents follow each other by key, each closed by an end token, and are cut
into sequences of one length, the last of a file being padded. Each file holds
record batches of fixed-size lists: ``ids``, and the masks ``used`` (not
padding) and ``last`` (a document ends here); ``keys`` names the documents that
end in a sequence. All batches but a file's last have the same number of rows,
so any sequence is found by its number, and is read from the mapped file
without a copy.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from clickmart.llm.common import text_groups, written
from clickmart.llm.token_counts import TokenLengths
from clickmart.session import new_run_dir

# Words and pre-tokens whose ids one worker keeps; a full cache starts anew.
KEPT_WORDS = 400_000
KEPT_PIECES = 1_000_000
ROWS_PER_BATCH = 64

Ids = np.ndarray


class WordIds(TokenLengths):
    """Token ids by white-space separated word, as the bytes of an array.

    For tokenizers that drop white space, so that a text's ids are those of its
    words. Pre-tokens up to U+00FF go straight to the model, in the form that the
    tokenizer's own byte mapping gives their characters.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.characters = {k: byte_level.pre_tokenize_str(chr(k))[0][0] for k in range(33, 256)}
        self.model = self.tokenizer.model
        if self.piece_ids("\xe9") != self.library_ids("\xe9"):
            raise ValueError("the tokenizer must map bytes to characters")

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        stem = text.rstrip(".,")
        if max(text) > "\xff" or not text.isprintable():
            ids = self.library_ids(text)
        elif stem.isalpha():
            ids = self.piece_ids(stem.lower()) + self.piece_ids(text[len(stem) :])
        elif any(special in text for special in self.special):
            ids = self.library_ids(text)
        else:
            ids = b"".join(map(self.piece_ids, self.pattern.findall(text.lower())))
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def library_ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def piece_ids(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) >= KEPT_PIECES:
                self.pieces.clear()
            tokens = self.model.tokenize(piece.translate(self.characters)) if piece else []
            ids = self.pieces[piece] = b"".join([token.id.to_bytes(self.dtype.itemsize, "little") for token in tokens])
        return ids

    def text_ids(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def _word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it; local files are mapped."""
    system, inner = fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system), inner


class SequenceWriter:
    """Packs ids into sequences and writes a record batch whenever enough are full."""

    def __init__(self, sink: pa.NativeFile, dtype: np.dtype, length: int):
        self.length, self.rows, self.held = length, 0, 0
        self.ids: list[Ids] = []
        self.ends: list[int] = []
        self.keys: list[int | None] = []
        self.dtype = dtype
        self.schema = pa.schema([
            ("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("used", pa.list_(pa.bool_(), length)),
            ("last", pa.list_(pa.bool_(), length)), ("keys", pa.list_(pa.int64()))])
        self.file = pa.ipc.new_file(sink, self.schema)

    def add(self, key: int | None, ids: Ids) -> None:
        self.ids.append(ids)
        self.held += len(ids)
        self.ends.append(self.held - 1)
        self.keys.append(key)
        if self.held >= ROWS_PER_BATCH * self.length:
            self.flush(self.held // (ROWS_PER_BATCH * self.length) * ROWS_PER_BATCH)

    def flush(self, rows: int) -> None:
        """Write ``rows`` sequences in batches; what is left stays for later."""
        ids, size = np.concatenate(self.ids), rows * self.length
        used = np.arange(size) < len(ids)
        now, rest = ids[:size], ids[size:]
        now = np.append(now, np.zeros(size - len(now), self.dtype))
        ends = np.array(self.ends)
        done = int(np.searchsorted(ends, size))
        last = np.zeros(size, bool)
        last[ends[:done]] = True
        cuts = np.searchsorted(ends[:done], np.arange(0, size + 1, self.length)).astype(np.int32)
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length) for values in (now, used, last)]
        keys = pa.ListArray.from_arrays(pa.array(cuts), pa.array(self.keys[:done], pa.int64()))
        table = pa.table([*columns, keys], schema=self.schema)
        self.file.write_table(table, max_chunksize=ROWS_PER_BATCH)
        self.ids, self.held = [rest], len(rest)
        self.ends, self.keys = (ends[done:] - size).tolist(), self.keys[done:]
        self.rows += rows

    def close(self) -> None:
        if self.held:
            self.flush(-(-self.held // self.length))
        self.file.close()


class SequenceFile:
    """Random access to a file's sequences."""

    def __init__(self, path: str):
        system, inner = file_system(path)
        self.file = pa.ipc.open_file(system.open_input_file(inner))

    def __len__(self) -> int:
        full = self.file.num_record_batches - 1
        return full * ROWS_PER_BATCH + self.file.get_batch(full).num_rows if full >= 0 else 0

    def __getitem__(self, number: int) -> dict[str, pa.Array]:
        """``ids``, ``used`` and ``last`` of one sequence, as views of the file."""
        if not 0 <= number < len(self):
            raise IndexError(number)
        batch = self.file.get_batch(number // ROWS_PER_BATCH)
        return {name: batch.column(name)[number % ROWS_PER_BATCH].values for name in ("ids", "used", "last")}

    def documents(self) -> Iterator[tuple[int | None, Ids]]:
        """Key and ids of every document, in order."""
        held: list[Ids] = []
        for k in range(self.file.num_record_batches):
            batch = self.file.get_batch(k)
            ids = batch.column("ids").flatten().to_numpy()
            ends = np.flatnonzero(batch.column("last").flatten().to_numpy(zero_copy_only=False)) + 1
            begin = 0
            for key, end in zip(batch.column("keys").flatten().to_pylist(), ends.tolist(), strict=True):
                yield key, np.concatenate([*held, ids[begin:end]])
                held, begin = [], end
            held.append(ids[begin:])


def write_sequences(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1, key: str = "doc_id",
                    folder: str | None = None) -> DataFrame:
    """Write all documents' token ids and return the files: (part, file, documents, tokens).

    Files go to ``folder``, by default a new one in the shared folder, and
    follow each other by ``part``. Keys are whole numbers in rising order;
    documents without a key come first, and rows that repeat a key follow each
    other by their texts' hash. Null and empty texts have the end token only.
    Special strings inside a text count as the library's default has it. A task
    that runs twice writes two files, of which one is listed. Other columns
    are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    folder = folder or new_run_dir(docs.sparkSession, "sequences")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(shared.value)
        part = TaskContext.get().partitionId()
        path = posixpath.join(folder, f"part-{part:06d}-{uuid.uuid4().hex}.arrow")
        system, inner = file_system(path)
        end, documents, tokens, writer = np.array([end_id], words.dtype).tobytes(), 0, 0, None
        for batch in batches:
            keys = iter(batch.column("key").to_pylist())
            for group in text_groups(text.as_py() for text in batch.column("text")):
                if writer is None:
                    system.create_dir(posixpath.dirname(inner), recursive=True)
                    sink = system.open_output_stream(inner)
                    writer = SequenceWriter(sink, words.dtype, length)
                for text in group:
                    ids = np.frombuffer(words.text_ids(text) + end, words.dtype)
                    writer.add(next(keys), ids)
                    documents, tokens = documents + 1, tokens + len(ids)
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "file": path, "documents": documents, "tokens": tokens}])

    texts = docs.select(F.col(key).cast("long").alias("key"), "text")
    ordered = texts.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", F.xxhash64("text"))
    return written(ordered.mapInArrow(write, "part long, file string, documents long, tokens long"), "sequence-files")


def read_documents(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """Every document of the files: key, start (ids before it) and its ids as little-endian 32-bit integers."""
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("file", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, rows, held = row["start"], [], 0
                for name, ids in SequenceFile(row["file"]).documents():
                    rows.append({"key": name, "start": start, "ids": ids.astype("<u4").tobytes()})
                    start, held = start + len(ids), held + len(ids)
                    if held > 500_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
    spread = placed.repartition(max(1, files.count()))
    return spread.mapInArrow(read, "key long, start long, ids binary").withColumnRenamed("key", key)
