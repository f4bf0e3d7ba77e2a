"""Steps leave no tables behind that nothing reads any more."""

import os

import corpus_pipeline
from adresreg.session import shared_dir


def test_steps_keep_only_what_their_results_read(spark):
    def stored():
        folder = f"{shared_dir(spark)}/runs"
        return set(os.listdir(folder)) if os.path.exists(folder) else set()

    text = " ".join(f"word{k}" for k in range(200))
    docs = spark.createDataFrame(
        [(1, text, "a"), (2, text + " more", "a"), (3, "another text", "b"), (3, "another text", "b"), (4, None, None), (None, "no id", "b")],
        "doc_id long, text string, source string")
    before = stored()
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(name.rsplit("-", 1)[0] for name in stored() - before) == ["dropped", "ids"]
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, "no id"), (1, text), (3, "another text"), (4, "")]
    before = stored()
    corpus_pipeline.mix_sources(spark, kept, "").collect()
    assert "copies" not in {name.rsplit("-", 1)[0] for name in stored() - before}
