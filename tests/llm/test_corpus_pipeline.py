"""Every stage on odd rows and on an empty table, and the whole run on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import prose


def write_labels(spark, folder, labels) -> str:
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_take_odd_rows_and_empty_tables(spark, odd_docs, no_docs, tmp_path):
    folder = write_labels(spark, tmp_path, [(n, n % 2, 0) for n in range(12, 20)])
    for number, docs in enumerate((odd_docs, no_docs)):
        for step, (name, stage) in enumerate(corpus_pipeline.STAGES):
            result, before = stage(spark, docs, folder), docs.columns
            result.write.parquet(path := f"{tmp_path}/{number}-{step}")
            docs = spark.read.parquet(path)
            assert step == len(corpus_pipeline.STAGES) - 1 or docs.columns == before, name
            assert (docs.count() == 0) == (number == 1)


def test_run_drops_bad_texts_and_copies(spark, tmp_path):
    rng = random.Random(17)
    texts = [prose(rng, rng.randint(150, 400)) for _ in range(400)]
    for n in range(0, 400, 5):
        texts[n] = texts[n].upper().replace(" ", "!! ")
    texts[7], words = texts[6], texts[11].split()
    texts[12] = " ".join([*words, "end"])
    rows = [(n, text, "en", f"s{n % 3}", len(text)) for n, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    folder = write_labels(spark, tmp_path, [(n, int(n % 5 > 0), 0) for n in range(400)])
    packed = corpus_pipeline.run(spark, folder)
    kept = {row.doc_id for row in packed.select("doc_id").distinct().collect()}
    assert not kept & {n for n in range(0, 400, 5)} and 7 not in kept
    assert packed.filter("offset + length > 2048 OR length != octet_length(ids) / 4").count() == 0
    assert len(kept) > 150
