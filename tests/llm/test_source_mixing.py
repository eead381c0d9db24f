"""Source targets, pivotal rounding and the mixed rows."""

import pytest

from starforge.llm.source_mixing import mix_sources, mixed_documents, source_targets


def _plain_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in full]
        left = total - sum(full.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: most * sizes[s] for s in free if share[s] > most * sizes[s]}
        if not over:
            return full | share
        full |= over


@pytest.mark.parametrize(
    "sizes", [{"a": 100, "b": 50, "c": 900, None: 7}, {"a": 1, "b": 1000, "c": 0, "d": 30, "e": 2}, {"z": 5}, {"a": 10, "B": 10, "é": 400}]
)
def test_targets_equal_repeated_resharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    assert got == pytest.approx(_plain_targets(sizes))


def _docs(spark, sizes):
    rows = [(i, s, " ".join(["w"] * n), "extra") for i, (s, n) in enumerate(sizes)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, copies string")


def test_each_source_comes_within_one_document_of_its_target(spark):
    docs = _docs(spark, [("big" if i % 3 else f"s{i % 4}", 1 + i * 7 % 40) for i in range(3000)] + [(None, 5)] * 9)
    mix = mix_sources(docs).collect()
    assert all(0 <= r.copies <= 3 for r in mix)
    for source in {r.source for r in mix}:
        own = [r for r in mix if r.source == source]
        assert abs(sum(r["size"] * r.rows * r.copies for r in own) - own[0].target) <= 40
    again = {(r.doc_id, r.copies) for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {(r.doc_id, r.copies) for r in mix}


def test_rounding_keeps_expected_copies(spark):
    docs = _docs(spark, [("a", 10)] * 30 + [("b", 10)] * 30)
    taken = [sum(r.copies for r in mix_sources(docs, seed=s * 100).collect() if r.doc_id in (30, 31, 32)) for s in range(12)]
    assert len(set(taken)) > 1


def test_mixed_rows_repeat_whole_documents(spark):
    docs = _docs(spark, [("a", 3), ("a", 0), ("b", 4), ("b", 5), (None, 6)]).union(_docs(spark, [("a", 3)]))
    copies = {(r.doc_id, r.source): r.copies for r in mix_sources(docs).collect()}
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    got = [(r.doc_id, r.source) for r in out.collect()]
    assert {k: got.count(k) for k in copies} == {k: n * (2 if k == (0, "a") else 1) for k, n in copies.items()}
    assert mixed_documents(docs.limit(0)).count() == 0
    nothing = spark.createDataFrame([(1, None, None, None), (None, None, None, None)], docs.schema)
    assert mixed_documents(nothing).count() == 2
