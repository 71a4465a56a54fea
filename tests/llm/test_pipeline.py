"""The corpus pipeline, stage by stage, on the small tables."""

import corpus_pipeline


def test_stages_keep_columns_and_lose_no_tokens(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables_dir), f"test-{name}")
        assert docs.columns == columns
        if name != "source-mix":
            assert .5 * n < docs.count() <= n
    packed = corpus_pipeline.pack_sequences(spark, docs, tables_dir)
    whole = packed.filter("start = 0").selectExpr("sum(doc_tokens) as n", "count(*) as docs").first()
    placed = packed.selectExpr("sum(length) as n", "count(distinct sequence_id) as sequences").first()
    assert whole.docs == docs.count() and whole.n == placed.n > .9 * 2048 * placed.sequences


def test_stages_take_an_empty_table(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables_dir).count() == 0


def test_one_copy_stays_whatever_its_doc_id(spark):
    text = lambda n: " ".join(f"word{n * 1000 + i}" for i in range(60))
    rows = [(None, text(1)), (None, text(2)), (None, text(2)), (5, text(3)), (5, text(3)), (5, text(4)), (None, text(5)), (9, text(5)), (7, text(5))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_copy(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, text(1)), (None, text(2)), (5, text(3)), (5, text(4)), (7, text(5))], key=str)


def test_mix_decides_on_each_row_whatever_its_doc_id(spark):
    rows = [(None if i % 2 else i % 10, f"w{i} " * (1 + i % 7), "ab"[i % 3 % 2]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    used = corpus_pipeline.mix(spark, docs, "").collect()
    words = sum(len(r.text.split()) for r in used)
    assert abs(words - 1.5 * sum(1 + i % 7 for i in range(300))) < 10
    assert {r.text for r in used if r.doc_id is None} and max(sum(r.text == t for r in used) for t in {r.text for r in used}) <= 2
