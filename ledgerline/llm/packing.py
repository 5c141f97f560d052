"""Packing tokenized documents into fixed-length training sequences, best-two-fit.

Documents are tokenized once; only those longer than a sequence are cut. Each
sequence is filled greedily with the largest piece that still fits. Then its
smallest piece is exchanged for two unpacked pieces if they fill the space
left by it more tightly.

Pieces are packed in groups of some 16 MB of text, so a task's memory stays
the same however large the table is, and each group leaves at most a few
sequences partly filled. The groups are drawn by hash, so each holds the same
mix of lengths.

Defined results: a null or empty text is just the end mark; repeated rows are
packed separately; an empty table gives no rows; extra columns of the
documents are not carried, those of the pieces are.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ledgerline.llm.columns import BATCH_ROWS, read_table, send_small_batches, text_or_empty

CAPACITY = 2048
END_ID = 0
GROUP_BYTES = 16 << 20
# A worker forgets its encoded words beyond so many.
_MOST_WORDS = 300_000


def _stem(word: str) -> str:
    """The word without the punctuation after its last letter, which is always a token run of its own."""
    stem = word.rstrip(punctuation)
    return stem if stem[-1:].isalpha() else word


class _Encoder:
    """Encodes texts word by word, each different word once.

    The vocabulary's pieces never cross white space, so a text's ids are its
    words' ids in turn, and most words of a text have been seen before.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        """Encode new words in one call and cut the ids at the words' places in it."""
        starts = np.cumsum([0] + [len(word) + 1 for word in words[:-1]])
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        at = np.array([start for start, _ in found.offsets], np.int64)
        cuts = (4 * np.searchsorted(at, starts)).tolist()
        for word, start, end in zip(words, cuts, [*cuts[1:], len(ids)]):
            self.known[word] = ids[start:end]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        if len(self.known) > _MOST_WORDS:
            self.known.clear()
        for text in texts:
            # Lower case must not turn text into a special token, nor lose a final sigma's context.
            if "<|" in text or "Σ" in text:
                yield self._ids(text).tobytes()
                continue
            words = text.lower().replace("\n", " ").split(" ")
            new = {word: _stem(word) for word in set(words) if word not in self.known}
            ends = {word: word[len(stem):] for word, stem in new.items() if len(word) > len(stem)}
            stems = [stem for stem in {*new.values(), *ends.values()} if stem not in self.known]
            for start in range(0, len(stems), 2000):
                self._learn(stems[start:start + 2000])
            for word, end in ends.items():
                self.known[word] = self.known[new[word]] + self.known[end]
            yield b"".join(map(self.known.__getitem__, words))


@cache
def _encoder(path: str) -> _Encoder:
    return _Encoder(path)


def tokenize_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Rows ``doc_id, piece, start, length, ids``: token ids as little-endian unsigned 32-bit numbers.

    Every document ends with ``end_id``. ``tokenizer`` is the path of a
    vocabulary file on the executors.
    """
    send_small_batches(docs.sparkSession)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        end = np.array([end_id], "<u4").tobytes()
        encoder = _encoder(tokenizer)
        for texts in batches:
            yield pd.Series([ids + end for ids in encoder.encode(texts.tolist())], dtype=object)
        encoder.known.clear()  # the worker stays, perhaps idle

    tokens = docs.select("doc_id", encode(text_or_empty(F.col("text"))).alias("ids"))
    width = 4 * capacity
    last = F.floor((F.octet_length("ids") - 1) / width).cast("int")
    pieces = tokens.select("doc_id", "ids", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    cut = pieces.withColumn("ids", F.substring(F.col("ids"), F.col("piece") * width + 1, F.lit(width)))
    return cut.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                      (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


def pack_lengths(lengths: list[int], capacity: int = CAPACITY) -> tuple[list[int], list[int]]:
    """Sequence number and offset for each length (from 1 to ``capacity``), by best-two-fit."""
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for place, length in enumerate(lengths):
        waiting[length].append(place)
    present = sum(1 << length for length, places in enumerate(waiting) if places)  # bit n: a piece of length n waits

    def largest(limit: int) -> int:
        return (present & ((1 << (limit + 1)) - 1)).bit_length() - 1

    def take(length: int) -> int:
        nonlocal present
        place = waiting[length].pop()
        if not waiting[length]:
            present &= ~(1 << length)
        return place

    def best_pair(room: int, above: int) -> tuple[int, int] | None:
        """The two waiting lengths with the largest sum over ``above`` and up to ``room``."""
        best, pair, first = above, None, largest(room - 1)
        while first > 0 and 2 * first > best:
            second = largest(min(first, room - first))
            if second == first and len(waiting[first]) < 2:
                second = largest(first - 1)
            if second > 0 and first + second > best:
                best, pair = first + second, (first, second)
                if best == room:
                    break
            first = largest(first - 1)
        return pair

    sequence, offset, number = [0] * len(lengths), [0] * len(lengths), 0
    while present:
        chosen, room = [], capacity
        while room and (length := largest(room)) > 0:
            chosen.append((length, take(length)))
            room -= length
        if room and present:
            smallest, place = chosen[-1]
            if pair := best_pair(room + smallest, smallest):
                chosen[-1:] = [(length, take(length)) for length in pair]
                waiting[smallest].append(place)
                present |= 1 << smallest
        at = 0
        for length, place in chosen:
            sequence[place], offset[place] = number, at
            at += length
        number += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, groups: int, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``start`` and ``length``; other columns stay."""
    kept = pieces.drop("sequence_id", "offset")
    schema = StructType(list(kept.schema.fields)).add("sequence_id", LongType()).add("offset", LongType())

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack_lengths(rows["length"].tolist(), capacity)
        return rows.assign(
            sequence_id=np.array(sequence, np.int64) + (int(key[0]) << 32), offset=np.array(offset, np.int64))

    return kept.groupBy(F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(groups))).applyInPandas(pack, schema)


def pack_tokens(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """The documents' pieces with their token ids and places in the packed sequences.

    The texts are dealt out by hash, a group to a task, which encodes and packs
    them in one go. Token ids take more room than text, so they are neither
    moved between tasks nor stored in between.
    """
    send_small_batches(docs.sparkSession)
    texts = docs.select("doc_id", text_or_empty(F.col("text")).alias("text"))
    schema = StructType([texts.schema[0]]).add("piece", "integer").add("start", "long").add("length", "long").add(
        "ids", "binary").add("sequence_id", "long").add("offset", "long")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.DataType, list[tuple]]]:
        """The type of ``doc_id`` and a group's pieces; a task that got far more than its share makes several groups."""
        end, width, encoder = np.array([end_id], "<u4").tobytes(), 4 * capacity, _encoder(tokenizer)
        pieces, held = [], 0
        for batch in batches:
            for doc_id, ids in zip(batch[0].to_pylist(), encoder.encode(batch[1].to_pylist())):
                ids += end
                pieces += [(doc_id, n, ids[n * width:(n + 1) * width]) for n in range(-(-len(ids) // width))]
            held += batch[1].nbytes
            if held > 2 * group_bytes:
                yield batch[0].type, pieces
                pieces, held = [], 0
        encoder.known.clear()  # the worker stays, perhaps idle
        if pieces:
            yield batch[0].type, pieces

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for id_type, pieces in encode(batches):
            types = [id_type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            lengths = [len(ids) // 4 for _, _, ids in pieces]
            sequence, offset = pack_lengths(lengths, capacity)
            rows = [(doc_id, n, n * capacity, length, ids, first + number, at)
                    for (doc_id, n, ids), length, number, at in zip(pieces, lengths, sequence, offset)]
            for start in range(0, len(rows), BATCH_ROWS):
                columns = zip(*rows[start:start + BATCH_ROWS])
                yield pa.RecordBatch.from_arrays([pa.array(*column) for column in zip(columns, types)], schema.names)
            first += max(sequence) + 1

    return texts.repartition(group_count(docs, group_bytes), "doc_id", "text").mapInArrow(pack, schema)


def group_count(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> int:
    """How many groups hold the table's text at ``group_bytes`` each."""
    total = docs.agg(F.sum(F.octet_length(text_or_empty(F.col("text"))).cast("long"))).first()[0] or 0
    return 1 + total // group_bytes


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every document's pieces lie in the packed sequences, with a checksum of their token ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = tokenize_pieces(docs, tokenizer or default_tokenizer())
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(checked, group_count(docs))
