"""The corpus pipeline as a whole, and bounds of its operators, on made-up rows."""

import os
import pickle
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from quarry.llm import decontamination, length_histogram, repeated_passages, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, count):
    return " ".join(f"w{n}" for n in np.random.default_rng(seed).integers(0, 5000, count))


def write_tables(spark, folder, rows, labels, items):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_stage_takes_effect(spark, tmp_path):
    shared, item = words(900, 60), words(901, 20)
    texts = {i: words(i, 80) for i in range(40)}
    texts |= {50: texts[0], 51: f"{words(51, 50)} {shared} {words(52, 50)}", 52: f"{words(53, 50)} {shared} {words(54, 50)}"}
    texts |= {53: f"{words(55, 40)} {item} {words(56, 40)}", 54: "too short", 55: "", 56: None, 57: "same words " * 40}
    rows = [(i, text, None, "a", None) for i, text in texts.items()]
    rows += [rows[3], (None, words(60, 90), "en", None, 5)]
    write_tables(spark, tmp_path, rows, [(i, 1, 0) for i in range(20)] + [(54, 0, None)], [(1, item), (2, None), (3, "the")])
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {row.doc_id: row.text for row in found.collect()}
    assert not {50, 53, 54, 55, 56, 57} & set(kept)
    assert all(shared not in text for text in kept.values())


def test_no_documents_give_no_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_merging_a_sketch_holds_one_part_at_a_time():
    anchors = np.random.default_rng(2).integers(0, 1 << 63, 5000).astype(np.uint64)
    twice = repeated_passages.sketch_rows(np.concatenate([anchors, anchors[:100]]))
    once = repeated_passages.sketch_rows(anchors[-100:])
    table = pa.Table.from_batches([twice, once]).sort_by("part").combine_chunks()
    parts = {}
    tracemalloc.start()
    for batch in repeated_passages.merge_sketches(iter(table.to_batches())):
        parts[batch.column(0)[0].as_py()] = batch.column(1)[0].as_py()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6 * repeated_passages.SHARD_CELLS
    sketch = pickle.loads(pickle.dumps(repeated_passages.Sketch(parts)))
    repeated = repeated_passages.may_repeat(anchors, sketch)
    assert repeated[:100].all() and repeated[-100:].all() and repeated.mean() < 0.1


def test_short_items_are_found_only_whole(spark):
    items = [(1, "What is gravity?"), (2, "Who is the author?"), (3, "Name the largest of all the planets."), (4, "Why?")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [
        "I wonder what is for dinner tonight and why",
        "this is the best soup of all the soups",
        "Please tell me: what is gravity",
        "name the largest of all planets",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [(row.doc_id, row.item_id) for row in decontamination.leaks_in(docs, benchmark).collect()] == [(2, 1)]
    assert sorted(row.doc_id for row in decontamination.without_leaks(docs, benchmark).collect()) == [0, 1, 3, 4]
    assert decontamination.without_leaks(docs, benchmark.limit(0)).count() == 5


def test_items_in_several_blocks_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 50)
    benchmark = spark.createDataFrame([(i, words(i, 30)) for i in range(6)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"{words(70 + i, 20)} {words(i, 30)}") for i in range(8)], "doc_id long, text string")
    assert sorted((row.doc_id, row.item_id) for row in decontamination.leaks_in(docs, benchmark).collect()) == [(i, i) for i in range(6)]


@pytest.mark.parametrize("text", ["a" + " " * 12_000 + "b", "\n\t " * 5000, "x\n" + "\n " * 9000 + "\nword", "é" + " " * 11_000 + "9"])
def test_long_white_space_gives_the_same_tokens(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], length_histogram.RANKS)
    assert length_histogram.token_count(text, path) == len(length_histogram.encoder(path).encode_ordinary(text))
    assert length_histogram.token_count("a" + " " * 2_000_000 + "b", path) == 2_000_001


def test_long_texts_are_learned_from(spark):
    rows = [(i, words(i, 3000 if i % 2 else 10)) for i in range(40)] + [(99, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 3 == 0) for i in range(100)], "doc_id long, toxic boolean").selectExpr("doc_id", "int(toxic) toxic")
    sample = toxicity.training_sample(docs, labels).collect()
    held_out = docs.where(toxicity.fold(docs.doc_id) == 0).where("text is not null").count()
    assert len(sample) == 40 - held_out
    assert max(len(row.text.split()) for row in sample) == 3000
