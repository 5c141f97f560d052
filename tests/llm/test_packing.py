"""Token pieces against direct encoding, and packings that are gapless, whole and tight."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm import packing


def test_pieces_hold_the_tokens_of_direct_encoding(odd_docs, odd_rows, no_docs):
    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    tricky = ["It's 5,000.50!! (a.b), c.,d ,. İSTANBUL ΣΊΣΥΦΟΣ. <|endoftext|> x.<|ENDOFTEXT|> \x1cé é."]
    docs = odd_docs.select("doc_id", "text").union(
        odd_docs.sparkSession.createDataFrame([(900, tricky[0])], "doc_id long, text string"))
    got: dict = {}
    for row in packing.tokenize_pieces(docs, path, capacity=500).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.length == len(ids) <= 500 and row.start == 500 * row.piece
        got.setdefault((row.doc_id, row.piece), []).append(ids)
    texts = {row[0]: row[1] for row in odd_rows if row[0] is not None} | {900: tricky[0]}
    for doc_id, text in texts.items():
        wanted = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = [got[key][0] for key in sorted(k for k in got if k[0] == doc_id)]
        assert [i for piece in pieces for i in piece] == wanted
        assert all(len(piece) == 500 for piece in pieces[:-1])
    assert packing.tokenize_pieces(no_docs, path).count() == 0


def bins(lengths: list[int], capacity: int) -> list[int]:
    sequence, offset = packing.pack_lengths(lengths, capacity)
    filled = [0] * (max(sequence, default=-1) + 1)
    for number, at, length in sorted(zip(sequence, offset, lengths)):
        assert at == filled[number]
        filled[number] += length
    return filled


def test_packing_is_gapless_and_near_the_least_number_of_sequences():
    rng = random.Random(1)
    for spread in (20, 300, 1000):
        lengths = [rng.randint(1, spread) for _ in range(3000)]
        filled = bins(lengths, 1000)
        assert sum(filled) == sum(lengths) and max(filled) <= 1000
        assert len(filled) <= 1.02 * sum(lengths) / 1000 + 2
    assert bins([], 10) == [] and bins([10, 10], 10) == [10, 10]


def test_the_smallest_piece_gives_way_to_two_that_fit_more_tightly():
    # Greedy takes 6 and 3, leaving 1; 2 and 2 fill the space of 3 and the gap exactly.
    sequence, _ = packing.pack_lengths([6, 3, 2, 2], 10)
    assert sequence[0] == sequence[2] == sequence[3] != sequence[1]


def test_packed_pieces_keep_their_columns(odd_docs, no_docs):
    pieces = odd_docs.selectExpr("doc_id", "0L AS start", "length(coalesce(text, '')) % 50 + 1L AS length", "shard", "text AS sequence_id")
    packed = packing.pack_pieces(pieces, groups=3, capacity=50)
    assert packed.columns == ["doc_id", "start", "length", "shard", "sequence_id", "offset"]
    assert packed.count() == odd_docs.count()
    assert packing.pack_pieces(pieces.limit(0), groups=1).count() == 0 and packing.group_count(no_docs) == 1


def test_token_ids_are_packed_where_they_are_made(odd_docs, no_docs):
    path = packing.default_tokenizer()
    docs = odd_docs.union(odd_docs.limit(5))
    for group_bytes in (1000, packing.GROUP_BYTES):
        packed = packing.pack_tokens(docs, path, capacity=50, group_bytes=group_bytes)
        plan = packed._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in plan and plan.index("MapInArrow") < plan.index("Repartition")
        rows = packed.collect()
        pieces = packing.tokenize_pieces(docs, path, capacity=50)
        assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
        assert Counter(tuple(row)[:5] for row in rows) == Counter(map(tuple, pieces.collect()))
        filled: Counter = Counter()
        for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
            assert row.offset == filled[row.sequence_id]
            filled[row.sequence_id] += row.length
        assert max(filled.values()) <= 50
    assert packing.pack_tokens(no_docs, path).count() == 0


def test_a_word_is_encoded_once_whatever_punctuation_follows(monkeypatch):
    encoder, learned = packing._Encoder(packing.default_tokenizer()), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: learned.extend(words) or learn(words))
    text = "end!! end?) end. end 'end' it's'. a1.. !!"
    assert list(encoder.encode([text])) == [encoder._ids(text).tobytes()]
    assert learned.count("end") == 1 and not {"end!!", "end?)", "end."} & set(learned)
