"""What decides the merge of a batch into stored rows."""

from adresreg.streaming.upsert import merge_latest


def test_only_gids_decide_a_merge(spark):
    def rows(*found):
        return spark.createDataFrame(found, "gid long, a int, b int, label string").drop("label")

    stored = rows((1, 1, 1, "loses"), (2, 1, 2, "untouched"), (3, 1, 2, "untouched too"), (9, 1, 3, "wins"), (5, 1, None, "no key"),
                  (6, 1, 4, "lost before its removal"), (7, 1, 4, "arrived before"))
    batch = rows((10, 1, 1, "wins"), (4, 1, 1, "loses at once"), (8, 1, 3, "loses"), (11, 1, None, "no key"), (12, 2, 2, "new"),
                 (7, 1, 4, "arrives again"))
    found = merge_latest(stored, batch, ["a", "b"])
    assert found.columns == ["gid", "arrived"]
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, False), (6, False), (7, True), (10, True), (11, True), (12, True)]
