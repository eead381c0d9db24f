"""Near copies of texts, vectors and lines against plain comparisons of all pairs."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starforge.llm import line_dedup, minhash_dedup, vector_dedup
from starforge.llm.components import connected_components
from starforge.llm.line_dedup import aligned_blocks, drop_shared_lines
from starforge.llm.minhash_dedup import drop_near_duplicates, near_duplicates
from starforge.llm.vector_dedup import vector_links


def _smallest_reachable(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_components_of_chains_and_stars(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(45)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    real = [x for x in links if x[0] != x[1]]
    assert got == _smallest_reachable({i for x in real for i in x}, real)
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def _texts():
    rng = random.Random(7)
    vocabulary = [f"w{i}é" for i in range(3000)]
    rows = []
    for i in range(60):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([3, 30, 200]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = [w if rng.random() > 0.03 else rng.choice(vocabulary) for w in words]
            rows.append((len(rows), rng.choice([" ", "\n", "\t "]).join(copy)))
    odd = [None, "", " \n", "one", "ONE", "a b", "A  b", "b a", "word " * 60_000]
    return rows + [(len(rows) + i, t) for i, t in enumerate(odd)]


def test_blocks_of_a_key_miss_no_pair_of_two_groups(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK_MEMBERS", 7)
    rng = random.Random(2)
    flips = lambda: sum(1 << rng.randrange(2048) for _ in range(rng.randrange(1, 14)))
    centre = rng.getrandbits(2048)
    sketches = [centre ^ flips() for _ in range(50)]
    words = lambda sketch: [int.from_bytes((sketch >> 64 * k & (1 << 64) - 1).to_bytes(8), signed=True) for k in range(32)]
    rows = [(i % 2, i, (80 + i % 30, words(sketch)), i % 5) for i, sketch in enumerate(sketches)]
    grouped = spark.createDataFrame(rows, "key long, id long, traits struct<n_shingles: long, sketch: array<long>>, group long")
    expected = {
        (a, b)
        for key, a, (size_a, _), group_a in rows
        for other, b, (size_b, _), group_b in rows
        if key == other and a > b and group_a != group_b and 10 * min(size_a, size_b) >= 8 * max(size_a, size_b)
        and 9 * (sketches[a] ^ sketches[b]).bit_count() <= size_a + size_b
    }
    assert expected
    assert {tuple(r) for r in minhash_dedup._pairs_across(grouped, 0.8).collect()} == expected


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_comparing_all_pairs(spark, width):
    rows = _texts()
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=width).collect()}
    assert {i: r.component_id for i, r in got.items()} == _smallest_reachable(sets, links)
    assert all(r.n_shingles == len(sets[i]) and r.kept == (r.component_id == i) for i, r in got.items())


def test_dropping_near_copies_keeps_columns_and_rows_without_ids(spark):
    rows = [(1, "a b c d e f", "x"), (2, "A b c d e f", None), (None, "a b c d e f", "y"), (4, None, "z"), (5, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keys string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 5]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_vector_links_equal_all_cosines(spark):
    rng = np.random.default_rng(2)
    rows, centres = [], rng.standard_normal((40, 24))
    for centre in centres:
        for _ in range(rng.choice([1, 3, 60])):
            rows.append((len(rows), (centre + 0.12 * rng.standard_normal(24)).tolist()))
    rows += [(len(rows) + i, v) for i, v in enumerate([rows[0][1], rows[0][1], [1.0, 0.0], [2.0, 0.0], [1e300, 1.0], [1e-300, 0.0]])]
    rows += [(len(rows) + i, v) for i, v in enumerate([None, [], [0.0, 0.0], [None, 1.0], [math.nan, 1.0], [math.inf, 1.0]])]
    usable = {i: np.array(v) / max(map(abs, v)) for i, v in rows[:-6]}
    unit = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    links = [(a, b) for a in unit for b in unit if a < b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.95]
    got = {r.vec_id: r for r in vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert {i: r.component_id for i, r in got.items()} == _smallest_reachable([i for i, _ in rows], links)
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in x for x in links) for i, _ in rows}
    assert vector_links(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_isolated_pairs_are_found_in_a_large_table(spark):
    rng = np.random.default_rng(6)
    one, other = rng.standard_normal((2, 60_000, 24))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(1, keepdims=True) * one
    other *= math.sqrt(1 - 0.951**2) / np.linalg.norm(other, axis=1, keepdims=True)
    vectors = np.concatenate([one, (0.951 * one + other)[:4000]])
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": pa.FixedSizeListArray.from_arrays(vectors.ravel(), 24).cast(pa.list_(pa.float64()))})
    found = vector_links(spark.createDataFrame(table)).where("n_links > 0").count()
    assert found >= 0.999 * 8000


def test_isolated_pairs_are_found_among_vectors_that_resemble_each_other(spark):
    rng = np.random.default_rng(7)
    # All vectors share one direction, so that two ordinary ones have a cosine near 0.8.
    one, other = rng.standard_normal((2, 30_000, 64))
    one = math.sqrt(0.8) * np.eye(64)[0] + math.sqrt(0.2) * one / np.linalg.norm(one, axis=1, keepdims=True)
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(1, keepdims=True) * one
    other *= math.sqrt(1 - 0.951**2) / np.linalg.norm(other, axis=1, keepdims=True)
    vectors = np.concatenate([one, (0.951 * one + other)[:1000]])
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": pa.FixedSizeListArray.from_arrays(vectors.ravel(), 64).cast(pa.list_(pa.float64()))})
    found = vector_links(spark.createDataFrame(table)).where("n_links > 0").count()
    assert found >= 0.99 * 2000


def test_neighbours_across_partitions_are_compared(spark, monkeypatch):
    # One pass, and partitions of fewer rows than a window.
    monkeypatch.setattr(vector_dedup, "passes_for", lambda count, threshold: 1)
    rng = np.random.default_rng(8)
    rows = [(i, rng.standard_normal(3).tolist()) for i in range(30)]
    unit = np.array([v for _, v in rows]) / np.linalg.norm([v for _, v in rows], axis=1, keepdims=True)
    links = [(a, b) for a, b in itertools.combinations(range(30), 2) if unit[a] @ unit[b] >= 0.95]
    got = {r.vec_id: r.component_id for r in vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert links and got == _smallest_reachable(range(30), links)


def test_patience_blocks():
    assert aligned_blocks([1, 2, 3, 4], [9, 2, 3, 8, 4]) == [(1, 3), (4, 5)]
    assert aligned_blocks([1, 7, 1, 5], [1, 7, 1, 6]) == [(0, 3)]
    assert aligned_blocks([1, 2], [2, 1]) in ([(0, 1)], [(1, 2)])
    assert aligned_blocks([1, 1], [1, 1]) == [(0, 2)] and aligned_blocks([], [1]) == []
    # Line 5 occurs once only between the fixed points 1 and 2; 7 and 8 nowhere.
    assert aligned_blocks([5, 1, 3, 5, 2, 5], [1, 4, 5, 2, 9, 5, 5, 6]) == [(0, 1), (2, 4), (5, 6)]
    assert aligned_blocks([0, 7, 7, 8, 8, 3], [4, 7, 8, 9, 7, 8, 8, 5]) == [(1, 2), (4, 7)]


def _longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        row = list(itertools.accumulate(range(len(b)), lambda left, j, old=row: old[j] + 1 if x == b[j] else max(left, old[j + 1]), initial=0))
    return row[-1]


@pytest.mark.parametrize("table_bits", [1, 1 << 28])
def test_repeated_lines_get_a_longest_alignment(monkeypatch, table_bits):
    monkeypatch.setattr(line_dedup, "_TABLE_BITS", table_bits)
    rng = random.Random(3)
    for _ in range(200):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(30))] for _ in range(2))
        pairs = line_dedup._ordinary(a, b)
        assert all(a[i] == b[j] for i, j in pairs) and len(pairs) == _longest_common(a, b)
        assert all(i < k and j < m for (i, j), (k, m) in itertools.pairwise(pairs))


def test_just_the_blocks_of_earlier_documents_go(spark):
    rng = random.Random(5)
    lines = ["", "", *[f"{i} " + "short" * (i % 4) for i in range(12)], *[f"{i} " + "a longer line " * 3 for i in range(6)]]
    texts = [[rng.choice(lines) for _ in range(rng.randrange(1, 14))] for _ in range(150)]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in drop_shared_lines(docs).collect()}
    blocks = lambda t: {tuple(t[a:b]) for a in range(len(t)) for b in range(a + 1, len(t) + 1) if t[a] and t[b - 1] and sum(map(len, t[a:b])) >= 40}
    before = set()
    for i, text in enumerate(texts):
        shared = {line for a in range(len(text)) for b in range(a + 1, len(text) + 1) if tuple(text[a:b]) in before for line in range(a, b)}
        assert got[i].n_removed_lines >= len(shared)
        left = got[i].text.split("\n")
        # Blank lines at the ends of a block may go or stay.
        assert Counter(filter(None, left)) == Counter(line for k, line in enumerate(text) if line and k not in shared)
        before |= blocks(text)


def test_labels_of_a_form_are_no_block(spark):
    # Names and answers are made up for this test.
    labels = ["Name of the applicant", "Place of residence", "Reason for applying"]
    filled = "\n".join(line for label in labels for line in (label, "an answer"))
    docs = spark.createDataFrame([(1, filled), (2, "\n".join(labels)), (3, "\n".join(labels))], "doc_id long, text string")
    assert {r.doc_id: r.n_removed_lines for r in drop_shared_lines(docs).collect()} == {1: 0, 2: 0, 3: 3}
    assert aligned_blocks([1, 9, 2, 3], [1, 2, 3]) == [(0, 1), (1, 3)]


def test_shared_lines_leave_the_later_document(spark):
    passage = "a passage of one line that is long enough\nand its second line"
    rows = [
        (1, f"first\n{passage}\nend of first"),
        (2, f"second\n{passage}  \n\nend"),
        (3, "short\nfirst"),
        (4, None),
        (5, ""),
        (6, f"first\n{passage}\nend of first"),
        (None, passage),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_removed_lines, r.text) for r in drop_shared_lines(docs).collect()}
    assert got == {1: (0, rows[0][1]), 2: (2, "second\n\nend"), 3: (0, "short\nfirst"), 4: (0, None), 5: (0, ""), 6: (4, ""), None: (0, passage)}
    assert drop_shared_lines(docs.limit(0)).count() == 0
