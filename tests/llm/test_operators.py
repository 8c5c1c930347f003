"""The language-model operators on small made-up rows, compared with plain Python."""

import collections
import hashlib
import itertools
import random
import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import (
    chat_format,
    compression_model,
    decontamination,
    length_histogram,
    license_scan,
    near_duplicates,
    quality_rules,
    repeated_passages,
    source_mixing,
    toxicity,
)
from quarry.llm.key_filter import key_filter
from quarry.llm.words import WORD_PATTERN, text_slices

WORD = re.compile(WORD_PATTERN)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, size string"


def words(seed, count, vocabulary=5000):
    return [f"w{n}" for n in np.random.default_rng(seed).integers(0, vocabulary, count)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd ones, exact and near copies, and a shared passage."""
    base, shared = words(1, 200), words(2, 60)
    near = base[:100] + ["changed"] + base[101:]
    return [
        None, "", " \n\t", "one", "one two three", "same same " * 50, "é ü 漢字 " * 8,
        " ".join(base), " ".join(base), " ".join(near),
        " ".join(words(3, 80) + shared + words(4, 50)), " ".join(shared + words(5, 90)),
        " ".join(words(6, 20_000)),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, None if i % 3 else f"s{i % 2}", None, "x", "y") for i, t in enumerate(texts)]
    rows += [(None, "no id here", None, "s0", None, None, None), rows[7]]
    return spark.createDataFrame(rows, SCHEMA)


def test_repeated_passages_match_a_count_of_all_windows(docs):
    rows = [(r.doc_id, WORD.findall(r.text or "")) for r in docs.collect()]
    count = collections.Counter(tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34))
    expected = []
    for doc_id, w in rows:
        gone = {i + k for i in range(len(w) - 34) if count[tuple(w[i : i + 35])] > 1 for k in range(35)}
        expected.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    cleaned, result = repeated_passages.remove_repeated(docs)
    found = [(r.doc_id, r[result].n_words, r[result].n_removed, " ".join(WORD.findall(r[result].text))) for r in cleaned.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_near_duplicate_groups_equal_brute_force_close_to_the_limit(spark):
    """Families whose members overlap by 0.7 to 0.9, so that few are linked to any one text."""
    draw = random.Random(5)
    texts = []
    for family in range(6):
        base = [f"w{family}x{n}" for n in range(120)]
        for _ in range(40):
            words = list(base)
            for place in draw.sample(range(120), draw.randint(0, 4)):
                words[place] = f"edit{draw.randrange(6)}"
            texts.append(" ".join(words))
    texts += [texts[0], "one two three", "One  two three", "", " ", None]
    found = {}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in near_duplicates.grouped(docs).collect():
        found.setdefault(bytes(row.group), set()).add(row.doc_id)

    def bag(text):
        words = (text or "").lower().split()
        return collections.Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))) if words else collections.Counter()

    bags = [bag(text) for text in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if bags[a] and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
            group = [group[a] if g == group[b] else g for g in group]
    expected = {frozenset(n for n, g in enumerate(group) if g == one) for one in group}
    assert len(expected) > 20
    assert {frozenset(ids) for ids in found.values()} == expected


def test_near_duplicates_share_a_group_and_one_stays(docs):
    groups = collections.defaultdict(set)
    for row in near_duplicates.grouped(docs).collect():
        groups[bytes(row.group)].add(row.doc_id)
    assert sorted(g for g in map(sorted, (x - {None} for x in groups.values())) if len(g) > 1) == [[7, 8, 9]]
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [0, 1, 2, 3, 4, 5, 6, 7, 10, 11, 12]


def test_signature_agreement_estimates_weighted_jaccard():
    [part] = text_slices(pa.array(["a b c d e f g h " * 3 + "x y z " * 9, "a b c d e f g h " * 5 + "x y z " * 6]))
    bag = near_duplicates.bags(part)
    counts = [dict(zip(bag[0][bag[1] == t], bag[2][bag[1] == t], strict=True)) for t in (0, 1)]
    keys = counts[0].keys() | counts[1].keys()
    exact = sum(min(c.get(k, 0) for c in counts) for k in keys) / sum(max(c.get(k, 0) for c in counts) for k in keys)
    agreement = []
    for seed in range(40):
        one, other = near_duplicates.signatures(bag[0] ^ np.uint64(seed * 977), *bag[1:], 2)
        agreement.append((one == other).mean())
    assert abs(np.mean(agreement) - exact) < 0.03


def test_mix_meets_targets_and_repeats_no_text_too_often(spark):
    rows = [(i, "w " * (1 + i % 50), None, ["a", "b", "c", None][min(3, i % 7)], 0, "", "") for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    planned, name = source_mixing.plan_copies(docs)
    found = planned.select("source", *(F.col(name[k]).alias(f"_{k}") for k in name)).toPandas()
    total = found["_size"].sum()
    assert found["_copies"].between(0, 3).all()
    sums = (found["_size"] * found["_copies"]).groupby(found["source"].fillna("")).sum()
    targets = found.groupby(found["source"].fillna(""))["_target"].first()
    assert abs(targets.sum() - total) < 1 and (abs(sums / targets - 1) < 0.02).all()
    assert source_mixing.mix_sources(docs).count() == found["_copies"].sum()


def test_length_histogram_matches_sums_over_all_lengths(spark):
    lengths = [0, 0, 3, 3, 7, 1024, 5000]
    found = length_histogram.length_histogram(spark.createDataFrame([(n,) for n in lengths], "length long")).collect()
    assert sorted(r.length for r in found) == sorted(set(lengths))
    for r in found:
        assert r.documents_within == sum(n <= r.length for n in lengths)
        assert r.tokens_cut == sum(min(n, r.length) for n in lengths)


def test_conversations_read_back_as_written(spark):
    # Made-up turns that imitate control strings.
    rows = [(1, 0, "user", "<|end|>"), (1, 1, "assistant", "<\\|text|> é\n\n"), (1, 2, "assistant", None), (1, 3, None, "漢"), (None, 0, "assistant", "\nb")]
    found = {r.conv_id: r for r in chat_format.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    said = "user\n<|end|>\nassistant\n<\\|text|> é\n\n\nassistant\n\n\n漢\n"
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256("<\\|text|> é\n\n".encode()).hexdigest() and found[None].loss_chars == 2


def test_licences_by_ordered_sentences(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software."
    rows = spark.createDataFrame([(mit,), ("word |\nReleased under the MIT License.",), ("a license",), (None,), ("",)], "text string")
    found = [[x.licence for x in r[0] or []] for r in rows.select(license_scan.find_licences(F.col("text"))).collect()]
    assert found == [["MIT"], ["MIT"], [], [], []]
    assert all(any(marker in sentence for marker in license_scan.MARKERS) for sentence in license_scan.SENTENCES.values())


GPL = "This program is free software{} you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation{} This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
CC = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
STANDARD_TEXTS = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("GPL-2.0-or-later", GPL.format(";", "; either version 2 of the License, or (at your option) any later version.")),
    ("GPL-3.0-or-later", GPL.format(":", ", either version 3 of the License, or (at your option) any later version.")),
    ("GPL-2.0-only", GPL.format(";", "; version 2.")),
    ("GPL-3.0-only", GPL.format(":", ", version 3.")),
    ("CC-BY-4.0", CC.format("")),
    ("CC-BY-SA-4.0", CC.format("-ShareAlike")),
    ("CC-BY-NC-4.0", CC.format("-NonCommercial")),
    ("CC-BY-ND-4.0", CC.format("-NoDerivatives")),
]


def test_standard_licence_texts_are_found_wrapped_and_below_a_copyright_line(spark):
    """Each with a made-up copyright line, apart or right above, and as a comment."""
    rows = []
    for licence, text in STANDARD_TEXTS:
        for width in (60, 72, 79):
            wrapped = "\n\n".join(textwrap.fill(part, width) for part in text.split("\n\n"))
            for gap in ("\n\n", "\n"):
                full = f"Some Title{gap}Copyright (c) 2020 Some Owner{gap}{wrapped}\n"
                rows += [(licence, full), (licence, textwrap.indent(full, " * ", lambda line: True))]
    texts = spark.createDataFrame(rows, "licence string, text string")
    found = texts.where(license_scan.may_state_licence(F.col("text"))).select("licence", "text", license_scan.find_licences(F.col("text")).alias("f")).collect()
    assert len(found) == len(rows)
    assert [(r.licence, r.text) for r in found if {x.licence for x in r.f} != {r.licence}] == []


def test_white_space_within_a_statement_does_not_hide_it(spark, tmp_path):
    gaps = [" ", "  ", "\t", "\n", "\n * "]
    rows = [(n, f"Some words.\n\nAll rights{gap}reserved.\n") for n, gap in enumerate(gaps)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = license_scan.document_licences(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(n, "all rights reserved") for n in range(len(gaps))]


def test_edited_benchmark_items_are_found_and_clean_texts_kept(spark, docs):
    item = words(9, 40)
    edited = item[:12] + ["new"] + item[13:25] + item[26:]
    rows = [(100, " ".join(words(10, 300) + edited + words(11, 10))), (101, " ".join(words(12, 300))), (102, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "")], "item_id long, text string")
    assert [r.doc_id for r in decontamination.without_leaks(texts, benchmark).orderBy("doc_id").collect()] == [101, 102]


def test_benchmark_copies_with_many_edits_are_found(spark):
    """Made-up items, each copied once with a fifth or a quarter of its words changed, or a word added after every two."""
    random = np.random.default_rng(20)
    items, rows = [words(100 + n, 40) for n in range(60)], []
    for n, item in enumerate(items):
        changed = set(random.choice(np.arange(1, 39), (8, 10)[n % 2], replace=False))
        copy = [f"new{i}" if i in changed else word for i, word in enumerate(item)]
        if n >= 50:
            copy = [word for i in range(0, 40, 2) for word in (*item[i : i + 2], f"new{i}")]
        rows.append((n, " ".join(words(200 + n, 100) + copy + words(300 + n, 100))))
    texts = spark.createDataFrame([*rows, (60, " ".join(words(400, 300)))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items)], "item_id long, text string")
    assert [r.doc_id for r in decontamination.without_leaks(texts, benchmark).collect()] == [60]


def test_byte_probabilities_sum_to_one_and_words_are_counted(docs):
    [part] = text_slices(pa.array(["abra cadabra", "", "the cat"]))
    keys, _ = compression_model.context_keys(*compression_model.byte_stream(part))
    trie = compression_model.Trie(*np.unique(keys, return_counts=True))
    for key in keys[:6]:
        every = (key & ~np.uint64(255)) | np.arange(256, dtype=np.uint64)
        assert abs((10 ** trie.log_probability(every)).sum() - 1) < 1e-5
    found = compression_model.score_documents(docs).collect()
    assert len(found) == docs.count() and all(r.n_known <= r.n_tokens and r.score < 0 for r in found)


def test_the_model_uses_all_counts_whatever_tasks_hold(docs, monkeypatch):
    whole = {(r.doc_id, r.n_tokens): r.score for r in compression_model.score_documents(docs).collect()}
    monkeypatch.setattr(compression_model, "TRIE_NODES", 100)
    parts = {(r.doc_id, r.n_tokens): r.score for r in compression_model.score_documents(docs).collect()}
    assert parts == pytest.approx(whole, rel=1e-5)
    rows = docs.where(~compression_model.is_held_out(F.col("doc_id"))).select("text").toArrow()["text"].combine_chunks()
    keys = np.concatenate([compression_model.context_keys(*compression_model.byte_stream(part))[0] for part in text_slices(rows)])
    trie = compression_model.Trie(*np.unique(keys, return_counts=True))
    for row in docs.where("doc_id is not null").collect():
        [part] = text_slices(pa.array([row.text], pa.string()))
        keys, _ = compression_model.context_keys(*compression_model.byte_stream(part))
        assert parts[row.doc_id, part.bounds[-1] + 1] == pytest.approx(trie.log_probability(keys).sum(), rel=1e-5)


def test_counts_of_the_quality_rules():
    counts, _ = quality_rules.statistics(pa.array([None, "a b\n\na b\n#", "x y z p q r s t " * 2]))
    assert counts.tolist() == [[0, 0, 0, 0, 0], [5, 5, 1, 1, 0], [16, 16, 0, 0, 16]]


def test_toxic_words_are_learned():
    random = np.random.default_rng(0)
    labels = (np.arange(300) % 4 == 0).astype(int)  # made-up insult in a quarter of the texts
    texts = [" ".join([*words(i, 60, 300), *["blockhead"] * y, *words(i + 999, random.integers(1, 40), 300)]) for i, y in enumerate(labels)]
    net = toxicity.train(texts[:240], labels[:240])
    [part] = text_slices(pa.array(texts[240:]))
    hashes, data, spans = toxicity.word_inputs(part)
    vectors = toxicity.word_vectors(net, toxicity.word_ids(net, hashes), toxicity.byte_means(net, data, spans))
    rows, owner = toxicity.window_rows(part.bounds)
    worst = np.full(60, -np.inf)
    np.maximum.at(worst, owner, toxicity.window_logits(net, vectors, rows))
    assert ((worst > 0) == labels[240:]).mean() > 0.9


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.keep_one_of_each(none).count() == 0
    assert repeated_passages.remove_repeated(none)[0].count() == 0
    assert source_mixing.mix_sources(none).count() == 0
    assert compression_model.score_documents(none).count() == 0


def test_key_filter_passes_every_key_and_few_others(spark):
    keys = spark.range(0, 3000, 3).toDF("key")
    passes = key_filter(keys)
    found = {row["id"] for row in spark.range(3000).where(passes(F.col("id"))).collect()}
    assert found >= set(range(0, 3000, 3)) and len(found) < 1010
    assert spark.range(10).where(key_filter(keys.limit(0))(F.col("id"))).count() == 0


def test_one_document_of_each_group_stays(spark):
    words = " ".join(f"word{i}" for i in range(80))
    # Made-up rows: exact and near copies, a repeated row, a null and an empty text.
    rows = [(1, words), (2, words), (3, words + " more"), (4, "something else"), (4, "something else"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row_key", F.lit("x"))
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [1, 4, 5, 6]


BSD = """Copyright (c) 2001, Example Works Inc.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY EXAMPLE WORKS INC. "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
ENDORSEMENT = """3. Neither the name of Example Works nor the names of its contributors may be
   used to endorse or promote products derived from this software without
   specific prior written permission.
"""
LESSER = """This library is free software; you can redistribute it and/or modify it under
the terms of the GNU Lesser General Public License as published by the Free
Software Foundation; either version 2.1 of the License, or (at your option) any
later version."""


def test_licences_that_name_their_owner(spark):
    # Made-up owner names in standard texts.
    texts = {
        "BSD-3-Clause": BSD.format(ENDORSEMENT),
        "BSD-2-Clause": BSD.format("").replace("EXAMPLE WORKS INC.", "THE COPYRIGHT HOLDERS AND CONTRIBUTORS"),
        "LGPL-2.1-or-later": LESSER,
        "Unlicense": "This is free and unencumbered software released into the public domain.",
    }
    rows = spark.createDataFrame(list(texts.items()), "licence string, text string").where(license_scan.may_state_licence(F.col("text")))
    found = rows.select("licence", license_scan.find_licences(F.col("text"))["licence"].alias("found")).collect()
    assert {row.licence: row.found for row in found} == {licence: [licence] for licence in texts}


def test_licence_rules_of_a_caller(spark):
    sentences = {"grant": "<name> lets you read this", "limit": "do not copy it"}
    rows = spark.createDataFrame([("Example Works lets you read this. Do not copy it!",), ("Do not copy it. We let you read this.",)], "text string")
    found = rows.select(license_scan.find_licences(F.col("text"), sentences, [("house", ["grant", "limit"])])["licence"]).collect()
    assert [row[0] for row in found] == [["house"], []]
