"""Targets of a mix, what it takes of documents, and its order."""

import random

from sheetmill.llm.curriculum import plan_mix, source_targets, training_order

SCHEMA = "doc_id long, text string, source string, size string"


def shared_out(sizes, share=1.5):
    """Targets by repeated resharing; sources weigh 3, 1, 2 in turn."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, free, out = share * sum(sizes.values()), set(order), {}
    while True:
        level = left / sum(weight[s] for s in free)
        over = [s for s in free if level * weight[s] > 2 * sizes[s] + 1e-9]
        if not over:
            return out | {s: level * weight[s] for s in free}
        for s in over:
            out[s] = 2.0 * sizes[s]
            left -= out[s]
            free.remove(s)


def documents():
    r = random.Random(3)
    rows = [(i, "w " * r.choice([0, 1, 5, 30, 200]), r.choice(["a", "b", "b", "b", "b", "c", "d", "é", None]), "x") for i in range(600)]
    return [*rows, (700, None, "a", "x"), (701, None, "only empty", "x")]


def test_mix_meets_its_targets(spark):
    rows = documents()
    got = plan_mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, t, s, _ in rows:
        sizes[s] = sizes.get(s, 0) + len((t or "").split())
    want = shared_out(sizes)
    for source, target in want.items():
        own = [r for r in got if r.source == source]
        assert all(abs(r.target - target) < 1e-6 and r.source_size == sizes[source] for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 1
    assert all(0 <= r.taken <= 2 * r.size and all(0 <= p <= 1 for p in r.positions) for r in got)
    assert all(len(r.positions) == -(-r.taken // r.size) for r in got if r.size)


def test_demand_follows_the_schedule(spark):
    rows = [(i, "w", "ab"[i % 2], "x") for i in range(2000)]
    got = plan_mix(spark.createDataFrame(rows, SCHEMA), schedules=((2, 0), (0, 2)), share=1.0).collect()
    early = {s: sum(p < .5 for r in got if r.source == s for p in r.positions) for s in "ab"}
    assert abs(early["a"] - 750) < 5 and abs(early["b"] - 250) < 5


def test_training_order_uses_documents_whole(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    plan = plan_mix(docs)
    uses = {r.doc_id: round(r.taken / r.size + 1e-9) if r.size else 0 for r in plan.collect()}
    out = training_order(docs, plan)
    assert out.columns == docs.columns
    seen = [r.doc_id for r in out.collect()]
    assert all(abs(seen.count(d) - n) <= 0 for d, n in uses.items())


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert plan_mix(docs).count() == 0 and source_targets(docs.selectExpr("source", "1L as size")).count() == 0
