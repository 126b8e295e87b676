import os

from corpus_pipeline import STAGES, remove_repeated_lines, run
from tests.llm.rows import documents, prose


def test_stages_over_the_small_tables(spark):
    tables = os.environ["TEST_DATA_DIR"].rstrip("/") + "/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    mix = run(spark, tables)
    known = {r.doc_id for r in docs.select("doc_id").collect()}
    assert {i for r in mix.select("doc_ids").collect() for i in r.doc_ids} <= known


def test_documents_emptied_by_line_removal_go(spark):
    passage = "\n".join(f"{prose(i, 12)}." for i in range(6))
    docs = documents(spark, [passage, passage, f"{passage}\n{prose(9, 20)}", prose(7, 30)])
    left = {r.doc_id: r.text for r in remove_repeated_lines(spark, docs, "").collect()}
    assert set(left) == {0, 2, 3}
    assert left[0] == passage and left[2].strip() == prose(9, 20) and left[3] == prose(7, 30)
