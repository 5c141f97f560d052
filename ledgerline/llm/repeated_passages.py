"""Removing passages that an earlier document already holds, by a distributed suffix array.

A passage is any ``width`` bytes of a text. A passage that also starts in a
document with a smaller id is removed, wherever it lies and however it overlaps
others.

Every place of a text starts a suffix, but sending ``width`` bytes for each of
them would multiply the corpus by fifty. A suffix is therefore filed under its
leading token, the eight bytes with the least hash among its first ``width``.
Neighbouring suffixes mostly share it, so they travel as one segment of text,
and equal passages always have equal leading tokens.

1. A sample of the leading tokens gives the splitters, which range-partition
   the segments into buckets of a few megabytes.
2. A bucket sorts its segments from the leading token on by multikey quicksort.
   Equal segments are decided at once. Where neighbours share only a part, just
   the passages that this part can hold are sorted and compared.
3. A leading token so frequent that it fills several buckets is spread over
   them. Each reports the first holder of its passages there, and these are
   compared across the buckets' boundaries.

Defined results: a null text is empty, texts shorter than ``width`` stay whole;
documents with one id never remove each other's passages, and those without an
id count as last; an empty table gives no rows; other columns stay, result
columns replace those of the same name.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.columns import read_table, send_small_batches, text_or_empty
from ledgerline.session import warehouse_root

# Passages may be 16 to 56 bytes wide.
WIDTH = 50
TOKEN = 8
# Text of the segments in one bucket, and text that a task files at a time.
BUCKET_BYTES = 6 << 20
FILED_BYTES = 8 << 20
# Leading tokens sampled for each bucket.
SAMPLED_TOKENS = 300
_SLICE = 1 << 20
_LAST = np.iinfo(np.int64).max


def cut_segments(text: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of suffixes with one leading token: first and last start, the token's place, and the token."""
    if len(text) < width:
        return (np.empty(0, np.int64),) * 4
    token = text.astype(np.uint64)
    for step in (1, 2, 4):
        token = token[:-step] << np.uint64(8 * step) | token[step:]
    mixed = token * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    # The place in the low half makes the least value name it.
    least = mixed & np.uint64(0xFFFFFFFF00000000) | np.arange(len(token), dtype=np.uint64)
    covered, span = 1, width - TOKEN + 1
    while covered < span:
        step = min(covered, span - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1])
    last = np.append(first[1:] - 1, len(place) - 1)
    return first, last, place[first], token[place[first]].view(np.int64)


def _slices(text: bytes, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text that together hold each of its passages once."""
    for start in range(0, max(len(text) - width + 1, 0), _SLICE):
        yield start, np.frombuffer(text, np.uint8, min(_SLICE + width - 1, len(text) - start), start)


def multikey_sort(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of ``words``, and for each place in it the first place with an equal row.

    Multikey quicksort, all runs of one depth at a time: rows are parted by one
    word, and only runs of equal rows go on to the next.
    """
    order = np.arange(len(words))
    run = np.zeros(len(words), np.int64)
    open_places = order.copy()
    for column in words.T:
        if len(open_places) < 2:
            break
        rows, runs = order[open_places], run[open_places]
        by = np.lexsort((column[rows], runs))
        rows = rows[by]  # runs stay where they are, as they are in order already
        word = column[rows]
        starts = np.append(True, (runs[1:] != runs[:-1]) | (word[1:] != word[:-1]))
        order[open_places] = rows
        run[open_places] = open_places[np.maximum.accumulate(np.where(starts, np.arange(len(starts)), 0))]
        open_places = open_places[~(starts & np.append(starts[1:], True))]
    return order, run


def _words(text: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(text).view(">u8").astype(np.uint64)


def _file_segments(texts: list[tuple[int, int, bytes]], splitters: np.ndarray, width: int) -> Iterator[pd.DataFrame]:
    """One block of segments for each bucket; equal segments of these texts are stored once."""
    known: dict[bytes, int] = {}
    found, cuts = [], []
    for number, (_, _, text) in enumerate(texts):
        for base, part in _slices(text, width):
            first, last, place, token = cut_segments(part, width)
            found += [known.setdefault(text[a:b], len(known))
                      for a, b in zip((first + base).tolist(), (last + base + width).tolist())]
            cuts.append((np.full(len(first), number), first + base, place - first, token))
    if not known:
        return
    number, start, lead, token = (np.concatenate(column) for column in zip(*cuts))
    segment = np.array(found)
    segments = list(known)
    _, once = np.unique(segment, return_index=True)
    low, high = (np.searchsorted(splitters, token[once], side) for side in ("left", "right"))
    # A token on several splitters has their buckets in turn, another one with each batch of texts.
    bucket = low + np.int64(abs(hash(texts[0][:2]))) % np.maximum(high - low, 1)
    by_bucket, by_use = np.argsort(bucket, kind="stable"), np.argsort(bucket[segment], kind="stable")
    buckets, ends = np.unique(bucket[by_bucket], return_index=True)
    use_ends = np.searchsorted(bucket[segment][by_use], buckets)
    local = np.empty(len(segments), np.int64)
    ids, tags = (np.array([text[i] for text in texts], np.int64) for i in (0, 1))
    squeeze = zstandard.ZstdCompressor(level=3).compress
    for of, a, b, c, d in zip(buckets, ends, [*ends[1:], len(by_bucket)], use_ends, [*use_ends[1:], len(by_use)]):
        held, uses = by_bucket[a:b], by_use[c:d]
        local[held] = np.arange(len(held))
        text = [segments[i] for i in held.tolist()]
        sizes = np.array([len(t) for t in text], np.uint8)
        yield pd.DataFrame([{
            "bucket": of, "texts": squeeze(b"".join(text)),
            "shapes": squeeze(sizes.tobytes() + lead[once][held].astype(np.uint8).tobytes()),
            "uses": squeeze(b"".join(column.tobytes() for column in (
                local[segment[uses]].astype("<u4"), start[uses], ids[number[uses]], tags[number[uses]].astype("<u4"))))}])


def _open_blocks(blocks: pd.DataFrame) -> tuple:
    """The segments of a bucket, joined, and their uses: text, sizes, leads; segment, start, id, tag."""
    unpack = zstandard.ZstdDecompressor().decompress
    texts, sizes, leads, uses, before = [], [], [], [], 0
    for text, shape, use in zip(blocks["texts"], blocks["shapes"], blocks["uses"]):
        texts.append(unpack(text))
        shape, use = np.frombuffer(unpack(shape), np.uint8), unpack(use)
        count, n = len(shape) // 2, len(use) // 24
        sizes.append(shape[:count])
        leads.append(shape[count:])
        uses.append((np.frombuffer(use, "<u4", n) + np.int64(before), np.frombuffer(use, np.int64, n, 4 * n),
                     np.frombuffer(use, np.int64, n, 12 * n), np.frombuffer(use, "<u4", n, 20 * n)))
        before += count
    return (b"".join(texts), np.concatenate(sizes).astype(np.int64), np.concatenate(leads).astype(np.int64),
            *(np.concatenate(column) for column in zip(*uses)))


_FOUND = "doc long, tag long, start long, length long, passage binary"


def _rows(doc, tag, start, length, passage=None) -> pd.DataFrame:
    return pd.DataFrame({"doc": doc, "tag": tag, "start": start, "length": length, "passage": passage})


def _spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``first[i], first[i] + 1, ..`` for ``count[i]`` values each, with the ``i`` they belong to."""
    owner = np.repeat(np.arange(len(count)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[owner]


def compare_bucket(blocks: pd.DataFrame, spread_tokens: np.ndarray, width: int) -> Iterator[pd.DataFrame]:
    """Spans to remove, and the first holders of passages under tokens that other buckets hold as well."""
    text, size, lead, segment, start, doc, tag = _open_blocks(blocks)
    pad = np.zeros(64, np.uint8)
    text = np.concatenate([pad, np.frombuffer(text, np.uint8), pad])
    anchor = 64 + np.cumsum(size) - size + lead
    ahead = size - lead
    after = sliding_window_view(text, 56)[anchor]
    after[np.arange(56) >= ahead[:, None]] = 0
    before = sliding_window_view(text, 48)[anchor - 48]
    before[np.arange(48) < 48 - lead[:, None]] = 0
    shape = (size << 8 | lead).astype(np.uint64)[:, None]
    order, run = multikey_sort(np.hstack([_words(after), _words(before), shape]))

    # Equal segments: all but the first holder's go.
    kinds, kind_at = np.unique(run, return_inverse=True)
    kind = np.empty(len(order), np.int64)
    kind[order] = kind_at
    used = np.argsort(kind[segment], kind="stable")
    of = kind[segment][used]
    begins = np.searchsorted(of, np.arange(len(kinds)))
    first = np.minimum.reduceat(doc[used], begins)
    later = doc[used] > first[of]
    yield _rows(doc[used][later], tag[used][later], start[used][later], size[segment][used][later])

    # Other segments share the text up to where sorted neighbours part.
    holders = used[~later]
    holder_begins = np.searchsorted(kind[segment][holders], np.arange(len(kinds) + 1))
    one = order[kinds]
    rows = after[one][:, :width]
    parts = rows[1:] != rows[:-1]
    common = np.where(parts.any(axis=1), parts.argmax(axis=1), width)
    shared = np.minimum(np.maximum(np.append(common, 0), np.append(0, common)), ahead[one])

    def held_by(kind_of: np.ndarray, offset: np.ndarray, length: np.ndarray, passage=None) -> pd.DataFrame:
        """A row for every first holder of these parts of segments."""
        which, use = _spread(holder_begins[kind_of], holder_begins[kind_of + 1] - holder_begins[kind_of])
        use = holders[use]
        return _rows(doc[use], tag[use], start[use] + offset[which], length[which],
                     None if passage is None else [passage[i].tobytes() for i in which])

    def passages(reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Kinds and offsets of the passages that end within ``reach`` bytes after their token's start."""
        return _spread(np.zeros(len(one), np.int64), np.maximum(lead[one] + reach - width + 1, 0))

    of, offset = passages(shared)
    if len(of):
        window = sliding_window_view(text, 56)[anchor[one][of] - lead[one][of] + offset]
        window[:, width:] = 0
        order, run = multikey_sort(_words(window))
        begins, run = np.unique(run, return_inverse=True)
        least = np.minimum.reduceat(first[of][order], begins)
        gone = np.empty(len(of), bool)
        gone[order] = first[of][order] > least[run]
        places = np.flatnonzero(gone)
        if len(places):
            breaks = np.append(True, (np.diff(places) != 1) | (np.diff(of[places]) != 0))
            heads, tails = places[breaks], places[np.append(breaks[1:], True)]
            yield held_by(of[heads], offset[heads], offset[tails] - offset[heads] + width)

    spread = np.isin(_words(after[one])[:, 0].view(np.int64), spread_tokens)
    if spread.any():
        of, offset = passages(np.where(spread, ahead[one], 0))
        window = sliding_window_view(text, width)[anchor[one][of] - lead[one][of] + offset]
        yield held_by(of, offset, np.full(len(of), width), window)


def _sample_splitters(rows: DataFrame, total: int, width: int) -> np.ndarray:
    """Leading tokens that part the segments into buckets of about equal size, from a sample of the texts."""
    buckets = 1 + 7 * total // (2 * BUCKET_BYTES)  # segments hold a text some three and a half times
    if buckets == 1:
        return np.empty(0, np.int64)

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [cut_segments(part, width)[3] for text in batch["text"] for _, part in _slices(text, width)]
            yield pd.DataFrame({"token": np.concatenate([np.empty(0, np.int64), *found])})

    share = min(1.0, buckets * SAMPLED_TOKENS * 20 / total)
    sampled = rows.select("text").sample(share, seed=7).mapInPandas(tokens, "token long")
    ranks = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    return np.array(sampled.agg(F.percentile_approx("token", ranks, F.lit(20 * buckets))).first()[0] or [], np.int64)


def find_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Spans of each text that an earlier document holds: ``doc, tag, spans``.

    ``doc`` and ``tag`` (``row_identity``) name the rows. ``spans`` are pairs of
    start and end in bytes, in order and apart from each other, as signed
    64-bit integers.
    """
    spark = docs.sparkSession
    send_small_batches(spark)
    rows = docs.select(*row_identity(docs), text_or_empty(F.col("text")).cast("binary").alias("text"))
    total = docs.agg(F.sum(F.octet_length(text_or_empty(F.col("text"))).cast("long"))).first()[0] or 0
    splitters = _sample_splitters(rows, total, width)
    tokens, times = np.unique(splitters, return_counts=True)
    spread_tokens = tokens[times > 1]

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, size = [], 0
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            texts.append(tuple(row))
            size += len(row.text)
            if size >= FILED_BYTES:
                yield from _file_segments(texts, splitters, width)
                texts, size = [], 0
        yield from _file_segments(texts, splitters, width)

    def compare(blocks: pd.DataFrame) -> pd.DataFrame:
        return pd.concat(list(compare_bucket(blocks, spread_tokens, width)))

    folder = f"{warehouse_root(spark)}/repeats-{uuid.uuid4().hex}"
    filed = rows.mapInPandas(file, "bucket int, texts binary, shapes binary, uses binary")
    filed.groupBy("bucket").applyInPandas(compare, _FOUND).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    holders = found.filter("passage IS NOT NULL")
    least = holders.groupBy("passage").agg(F.min("doc").alias("least"))
    across = holders.join(least, "passage").filter("doc > least")

    @F.pandas_udf("binary")
    def merge(spans: pd.Series) -> pd.Series:
        return spans.map(_merge_spans)

    spans = found.filter("passage IS NULL").select("doc", "tag", "start", "length").union(
        across.select("doc", "tag", "start", "length"))
    packed = spans.groupBy("doc", "tag").agg(F.collect_list(F.col("start") * 128 + F.col("length")).alias("spans"))
    packed.select("doc", "tag", merge("spans").alias("spans")).write.parquet(f"{folder}/spans")
    return spark.read.parquet(f"{folder}/spans")


def _merge_spans(packed: np.ndarray) -> bytes:
    """Overlapping and touching spans joined; each comes as 128 times its start plus its length."""
    packed = np.sort(packed)
    start, end = packed >> 7, np.maximum.accumulate((packed >> 7) + (packed & 127))
    new = np.append(True, start[1:] > end[:-1])
    return np.stack([start[new], end[np.append(new[1:], True)]], axis=1).astype(np.int64).tobytes()


def row_identity(docs: DataFrame) -> list:
    """A row's id, missing ones last, and a checksum that tells texts with one id apart."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_LAST))).alias("doc"),
            F.crc32(text_or_empty(F.col("text"))).alias("tag")]


def remove_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Add ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans`` to documents with ``doc_id`` and ``text``."""
    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, packed in zip(texts, spans):
            pairs = np.frombuffer(packed or b"", np.int64).reshape(-1, 2)
            kept = b"".join(text[a:b] for a, b in zip([0, *pairs[:, 1].tolist()], [*pairs[:, 0].tolist(), len(text)]))
            rows.append((kept, len(text) - len(kept), len(pairs)))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), *row_identity(docs),
                       text_or_empty(F.col("text")).cast("binary").alias("text"))
    joined = rows.join(find_repeats(docs, width), ["doc", "tag"], "left").select("row", cut("text", "spans").alias("cut"))
    results = ("kept", "n_removed", "n_spans")
    return joined.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in results], "cut.*")


def strip_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document an earlier one already holds, with a digest of what is left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", F.octet_length(text_or_empty(F.col("text"))).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
