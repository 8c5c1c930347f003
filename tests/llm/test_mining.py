"""Phrases, hard negatives and personal data, compared with plain Python on made-up rows."""

import collections
import hashlib
import math
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives, personal_data, phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, lang string, phrase string, value string"


def counted_phrases(rows, threshold, most):
    """Phrases by counting every run of words in memory."""
    f, n = collections.Counter(), collections.Counter()
    for _, text, lang, *_ in rows:
        lang = lang if lang is not None else "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i : i + m])) for m in range(1, 5) for i in range(len(words) - m + 1))
    frequent = {k: a for k, a in f.items() if len(k[1]) > 1 and a >= threshold}
    absorbed = {
        (lang, p[i : i + m])
        for (lang, p), a in frequent.items()
        for m in range(2, len(p))
        for i in range(len(p) - m + 1)
        if 100 * a >= 80 * f[lang, p[i : i + m]]
    }
    found = collections.defaultdict(list)
    for (lang, p), a in frequent.items():
        score, _, l, r = min((2_000_000 * a // (f[lang, p[:k]] + f[lang, p[k:]]), k, f[lang, p[:k]], f[lang, p[k:]]) for k in range(1, len(p)))
        if (lang, p) not in absorbed:
            found[lang].append((-score, -a, " ".join(p).encode(), l, r))
    return [
        (lang, rank, text.decode(), -a, l, r, n[lang], -score)
        for lang, rows in found.items()
        for rank, (score, a, text, l, r) in enumerate(sorted(rows)[:most], 1)
    ]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with few different words, and odd ones."""
    random = np.random.default_rng(7)
    vocabulary = ["The", "the", "new", "york", "Zürich", "漢字", "of", "a.b", "x\ty", "-", "end!", "two  spaces", "line\nbreak"]
    rows = [(i, " ".join(random.choice(vocabulary, 60)), ["en", "de", None][i % 3], "p", "v") for i in range(90)]
    odd = [None, "", " \t\n", "one", "...", "york " * 5000, "new york new york"]
    return rows + [(100 + i, text, "en", None, None) for i, text in enumerate(odd)] + [rows[0], (None, None, None, None, None)]


def test_phrases_match_a_count_of_all_runs(spark, texts, monkeypatch):
    monkeypatch.setattr(phrases, "HELD", 500)
    docs = spark.createDataFrame(texts, DOCS)
    found = [tuple(row) for row in phrases.mined_phrases(docs, 12, 40).collect()]
    assert found
    assert sorted(found) == sorted(counted_phrases(texts, 12, 40))
    assert phrases.mined_phrases(docs.limit(0)).count() == 0


def test_summary_keeps_every_frequent_key(monkeypatch):
    monkeypatch.setattr(phrases, "HELD", 100)
    random = np.random.default_rng(1)
    keys = np.concatenate([random.integers(0, 1 << 32, 20_000), np.repeat(np.arange(50), 30)]).astype(np.uint32)
    random.shuffle(keys)
    summary = phrases.Summary(len(keys), 30)
    for part in np.array_split(keys, 100):
        summary.add(*np.unique(part, return_counts=True))
    kept = summary.frequent()
    assert set(range(50)) <= set(kept.tolist())
    assert len(summary.keys) <= summary.capacity < 1000


def scored_rows(rows):
    """Anchors' positives and negatives by scoring every pair in memory."""
    used = [(i, l, v) for i, l, v in rows if None not in (i, l, v) and all(x is not None and math.isfinite(x) for x in v)]
    width = max(len(v) for *_, v in used)
    vectors = np.array([[math.floor(256 * x) for x in v] + [0] * (width - len(v)) for *_, v in used])
    found = []
    for anchor in {i: k for k, (i, *_) in reversed(list(enumerate(used))) if i % 10 == 0}.values():
        scores = vectors @ vectors[anchor]
        order = sorted((k for k in range(len(used)) if used[k][0] != used[anchor][0]), key=lambda k: (-scores[k], used[k][0]))
        for positive in [k for k in order if used[k][1] == used[anchor][1]][:5]:
            near = [k for k in order if used[k][1] != used[anchor][1] and 80 * scores[positive] <= 100 * scores[k] <= 100 * scores[positive]]
            found += [
                (used[anchor][0], used[positive][0], rank, used[k][0], int(scores[positive]), int(scores[k]))
                for rank, k in enumerate(near[:5], 1)
            ]
    return sorted(found)


def test_hard_negatives_match_scores_of_all_pairs(spark, monkeypatch):
    for name, value in {"LEAF_SAMPLE": 8, "BLOCK_ROWS": 16, "ANCHORS_AT_ONCE": 3, "SAMPLE_ROWS": 150}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 8))
    vectors = centres[random.integers(0, 6, 300)] + random.normal(scale=0.4, size=(300, 8))
    rows = [(i, int(random.integers(0, 4)), [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    rows += [(300 + i, i % 4, rows[5][2]) for i in range(90)]  # one common vector
    rows += [(400, None, rows[0][2]), (410, 1, None), (420, 1, [float("nan")] * 8), (430, 1, [None] * 8), (None, 1, rows[0][2])]
    rows += [(440, 2, [1.0, 2.0]), (450, 9, rows[3][2]), (460, 2, [])]
    table = spark.createDataFrame(rows, "id long, label int, embedding array<float>")
    used = hard_negatives.usable_rows(table, "embedding", F.col("label"))
    found = sorted(map(tuple, hard_negatives.hard_negatives(used, F.col("id") % 10 == 0).collect()))
    assert found == scored_rows(rows)
    assert hard_negatives.hard_negatives(used.limit(0), F.col("id") % 10 == 0).count() == 0


def test_tree_leaves_out_far_subtrees():
    random = np.random.default_rng(5)
    rows = np.repeat(np.eye(8) * 1000, 100, axis=0) + random.normal(size=(800, 8))
    tree = hard_negatives.grow(rows)
    for node in tree.nodes:
        node.low, node.high = np.full((2, len(node.points), len(node.points)), 0.0)
    batch = pa.array([row.tobytes() for row in rows], pa.binary())
    assert np.array_equal(hard_negatives.matrix(batch, 8), rows)
    away = hard_negatives.distances(rows, tree.nodes[0].points)
    nearest = away[:, :-1].argmin(axis=1)
    node = hard_negatives.Node(tree.nodes[0].points, [-1 - i for i in range(len(tree.nodes[0].points))])
    node.low = np.array([away[nearest == i].min(axis=0) for i in range(8)]).T
    node.high = np.array([away[nearest == i].max(axis=0) for i in range(8)]).T
    flat = hard_negatives.Tree(8, [node], 8)
    assert flat.leaves_within(rows[0], np.array([9e5]), np.array([np.inf])) == [nearest[0]]


def luhn(number):
    doubled = [2 * int(x) if i % 2 else int(x) for i, x in enumerate(reversed(number))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def spans_by_rule(text):
    digits = lambda x: re.sub("[^0-9]", "", x)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) <= 255 for part in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(digits(x)) <= 19 and luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(digits(x)) <= 15),
    }
    return {kind: [m.span() for m in re.finditer(rule, text or "") if valid(m[0])] for kind, (rule, valid) in rules.items()}


# All identifiers below are made up for the tests.
PERSONAL = [
    None, "", "nothing here", "é a.b@c.de_x@y.zz 漢字@x.y, a@b, @c.d a@b..c 'q@r.s'", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111 1", "+1 (555) 010-9999 or +49.30.1234567 +1 2 3 ++44 20 7946 0000  x",
    "😀 x@y.org 😀 10.0.0.1", "9" * 30_000, "a" * 50_000, "a@b" + ".c" * 30_000, "1.1.1.1 " * 3000, "5 " * 20_000,
]


def test_finds_by_rule_match_plain_patterns(spark):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate([*PERSONAL, PERSONAL[3]])], "doc_id long, text string, email string")
    found, names = personal_data.personal_data(docs)
    assert "email" in found.columns and names["email"] != "email"
    rows = found.collect()
    assert len(rows) == docs.count()
    for row in rows:
        expected = spans_by_rule([*PERSONAL, PERSONAL[3]][row.doc_id])
        assert {kind: [tuple(span) for span in row[names[kind]]] for kind in personal_data.KINDS} == expected
    assert personal_data.personal_data(docs.limit(0))[0].count() == 0


def test_wording_of_known_addresses_finds_an_unknown_form(spark, tmp_path):
    known = [f"my mail address is {name}@mail.example and of course {n}00200300" for n, name in enumerate("abcdefg")]
    new = ["the mail address is anna(at)mail.example.777777", "he of course 123456789 it", "of course. " * 40]
    rows = [(i, text) for i, text in enumerate([*known, *new, new[0]])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = personal_data.document_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.spans for row in found[7:]] == ["email:20:47", "", "", "email:20:47"]
    assert [row.n_email for row in found] == [1] * 7 + [0] * 4
    assert found[0].base_sha256 == hashlib.sha256(b"email:19:33").hexdigest()
