"""Pack tokenised documents into fixed-length training sequences.

Harmonic packing: a piece of ``n`` tokens belongs to class ``capacity // n``, and each sequence of
class ``k`` takes exactly ``k`` pieces. Full-length pieces fill a sequence alone, and what is left of
a document is cut at powers of two, whose classes fill without a gap, until a short tail remains.
Only tails leave padding, less than one tail a sequence. Every task packs its own documents;
when it ends, pieces in unfinished sequences are joined, cut into full sequences, and the
last one into powers of two, which need no padding either.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from walletlake.llm import textscan as ts
from walletlake.llm.frames import utf8

TOKENIZER_FILE = "word_bpe_49k.json"
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_SPACE = ~ts.NOT_SPACE
_MARK = np.array([chr(b) in ".,;:!?" for b in range(256)])
_MAX_WORDS = 500_000


class WordEncoder(dict):
    """Token ids of words as little-endian 32-bit bytes, each distinct word encoded once.

    Holds for tokenizers that treat white space as a border and drop it, ignore case, and part
    letters from punctuation: the ids of a text are then those of its words, one after another. When full, it
    keeps its words as ``older`` until it is full again, and takes back those that are met once more.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.tokenizer, self.older = Tokenizer.from_buffer(model), {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = np.array(self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= _MAX_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, _plain(text).split()))


def _plain(text: bytes) -> bytes:
    """The text with fewer distinct words but the same tokens: ASCII letters in lower case, and a single
    punctuation mark at the end of a word set apart. Special tokens stand in <>, where case counts."""
    if b"<" not in text:
        text = text.lower()
    data = np.frombuffer(text + b"  ", np.uint8)
    ends = np.flatnonzero(_MARK[data[1:-1]] & _LETTER[data[:-2]] & _SPACE[data[2:]]) + 1
    return np.insert(data, ends, 32).tobytes() if len(ends) else text


def _encoder(model: bytes) -> WordEncoder:
    """One encoder for each Python worker, kept from task to task."""
    if ts.worker_cache.get("model") != model:
        ts.release_memory()
        ts.worker_cache.update(model=model, encoder=WordEncoder(model))
    return ts.worker_cache["encoder"]


def cut_lengths(tokens: int, capacity: int, shortest: int) -> list[int]:
    """Lengths of a document's pieces: full sequences, powers of two, and a tail."""
    lengths = [capacity] * (tokens // capacity)
    left = tokens % capacity
    while left >= shortest:
        lengths.append(1 << (left.bit_length() - 1))
        left -= lengths[-1]
    return lengths + [left] * (left > 0)


class _Packer:
    """Sequences that one task fills. Pieces are (row, start, ids)."""

    def __init__(self, capacity: int, shortest: int):
        self.capacity, self.shortest = capacity, shortest
        self.open: dict[int, list] = defaultdict(list)
        self.sequence, self.out = TaskContext.get().partitionId() << 40, []

    def close(self, pieces: list) -> None:
        offset = 0
        for row, start, ids in pieces:
            self.out.append((row, start, ids, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1

    def add(self, row: tuple, ids: bytes) -> None:
        start = 0
        for n in cut_lengths(len(ids) // 4, self.capacity, self.shortest):
            places = self.capacity // n
            self.open[places].append((row, start, ids[4 * start:4 * (start + n)]))
            start += n
            if len(self.open[places]) == places:
                self.close(self.open.pop(places))

    def finish(self) -> None:
        rest = [piece for places in sorted(self.open) for piece in self.open[places]]
        left = sum(len(ids) for _, _, ids in rest) // 4
        while left:
            room = size = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            taken = []
            while room:
                row, start, ids = rest.pop(0)
                if len(ids) // 4 > room:
                    rest.insert(0, (row, start + room, ids[4 * room:]))
                    ids = ids[:4 * room]
                taken.append((row, start, ids))
                room -= len(ids) // 4
            self.close(taken)
            left -= size
        self.open.clear()


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048, end_id: int = 1,
                   shortest: int = 128, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens (a power of two).

    A document is its text's token ids and then ``end_id``, so a null or empty text is one token.
    Returns one row per piece: the id column, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (place in
    the sequence, without gaps from 0). Other columns are left out; ids may be null or repeat, and
    each row is packed as a document of its own. Nothing is shuffled.

    ``tokenizer_path`` is a tokenizer file that drops white space and ignores case, by default
    ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), utf8(text_col).alias("text"))
    id_type = texts.schema["id"].dataType
    schema = T.StructType([T.StructField("id", id_type), *[T.StructField(n, T.BinaryType() if n == "ids" else T.LongType()) for n in
                           ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")]])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, encoder, kind = _Packer(capacity, shortest), _encoder(model.value), None

        def made() -> pa.RecordBatch:
            rows, starts, ids, sequences, offsets = zip(*packer.out)
            packer.out = []
            long = lambda values: pa.array(values, pa.int64())
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), long(starts), long([len(x) // 4 for x in ids]), pa.array(ids, pa.binary()),
                                               long([r[1] for r in rows]), long(sequences), long(offsets)], schema.fieldNames())

        for batch in batches:
            kind = batch.column(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                packer.add((key, len(ids) // 4), ids)
                if len(packer.out) >= 5000:
                    yield made()
        packer.finish()
        if packer.out:
            yield made()

    return texts.mapInArrow(pack, schema).withColumnRenamed("id", id_col)
