import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

from corpus_pipeline import COLUMNS, STAGES, drop_near_duplicates, run
from odd_texts import PROSE


def test_stages_keep_the_columns_and_shrink(spark, data_root, tokenizer):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert tuple(docs.columns) == COLUMNS and 0 < docs.count() <= before
        before = docs.count()


def test_run_packs_each_document_once(spark, data_root, tokenizer):
    packed = run(spark, f"{data_root}/sf0.001")
    assert packed.count() == packed.select("doc_id", "piece").distinct().count() > 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    other, third = "nothing in this line is like the rest of them", "a third text about boats and the sea at night"
    rows = [(3, PROSE), (7, PROSE), (7, other), (7, other), (8, third), (8, "quite another matter altogether"), (9, third), (10, None)]
    docs = spark.createDataFrame([(i, t, "en", "web", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = sorted((r.doc_id, r.text) for r in drop_near_duplicates(spark, docs, "").collect() if r.text)
    assert kept == sorted([(3, PROSE), (7, other), (8, third), (8, "quite another matter altogether")])
