"""The document pipeline end to end on a small table that the test makes up."""

import random

from corpus_pipeline import run


def test_stages_keep_clean_documents(spark, tmp_path):
    def text(seed, count=80):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("abcdefghijkl", k=5)) for _ in range(count))

    item = text(100, 40)
    rows = [(i, text(i), "en", "s", 480) for i in range(12)]
    rows += [(20, text(0), "en", "s", 480), (21, "123 !", None, "s", 5), (22, None, None, None, None), (23, f"{text(5000)} {item}", "en", "s", 700)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id for r in run(spark, str(tmp_path)).collect()}
    assert len(found) == 12 and found - {0, 20} == set(range(1, 12))
