"""The filter audit against a run of the filters in every order, document by document."""

import itertools
import re

from sheetmill.llm import filter_audit as audit


def brute(docs, labels):
    """{(part, order, step): counts} by applying the filters one after the other."""
    fails, good, toxic = {}, {d for d, q, t in labels if q == 1}, {d for d, q, t in labels if t == 1}
    for row, (doc, source, text) in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = doc is not None and any(d is not None and d < doc and (t or "") == text for d, _, t in docs)
        tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": copy}
        fails[row] = {f for f, failed in tests.items() if failed}
    out, orders = {}, ["".join(o) for o in itertools.permutations("ABCDE")]
    for part in {s or "" for _, s, _ in docs}:
        rows = {i for i, d in enumerate(docs) if (d[1] or "") == part}
        total = dict.fromkeys("ABCDE", 0)
        for order in orders:
            left = set(rows)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in fails[i]}
                left -= gone
                total[f] += len(gone)
                out[part, order, step] = [len(left), len(gone), sum(f in fails[i] for i in rows) - len(gone), sum(fails[i] == {f} for i in rows),
                                          sum(docs[i][0] in good for i in gone), sum(docs[i][0] in toxic for i in gone)]
        for order in orders:
            for step, f in enumerate(order, 1):
                out[part, order, step].append(total[f])
    return out


def found(rows):
    return {(r.part, r.filter_order, r.step): list(r)[3:] for r in rows}


def test_every_order_matches_a_run_of_the_filters(spark, tmp_path):
    plain = " ".join(f"word{i}" for i in range(60))
    docs = [(1, "a", plain), (2, "a", plain), (3, "b", plain), (3, "b", plain), (4, None, ""), (5, "", None), (None, "a", plain),
            (6, "a", plain.upper()), (7, "b", "same " * 70), (8, "b", plain + " #"), (9, None, "Ä # Ö"), (10, "a", "é\x0bx\xa0y " * 20000),
            (11, "b", plain.upper() + " #"), (12, "b", plain.upper() + " #")]
    labels = [(1, 1, 0), (2, 1, 1), (2, None, 0), (3, 0, 1), (8, 1, 0), (12, 1, 1), (99, 1, 1), (None, 1, 1)]
    spark.createDataFrame([(*d, "x", 0) for d in docs], "doc_id long, source string, text string, part string, fails int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    report = audit.filter_order_report(spark, str(tmp_path))
    rows = report.collect()
    assert len(rows) == 3 * 120 * 5 and found(rows) == brute(docs, labels)
    assert dict(report.dtypes) == {"part": "string", "filter_order": "string", "step": "int", **dict.fromkeys(
        ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"], "bigint")}


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit.audit_orders(audit.count_failures(docs, labels)).count() == 0
