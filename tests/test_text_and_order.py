"""Search labels, tokens and dense numbering."""

from pyspark.sql import functions as F

from adresreg.functions.text import address_label, positional_tokens
from adresreg.operators.ordering import number_rows_by


def test_label_and_tokens(spark):
    df = spark.createDataFrame(
        [("Kerkstraat", 1, None, None, "Delft"), ("Kerkstraat", 1, "a", "2", "Delft"), ("Straße", 7, None, "b", None),
         ("Rijërade Rijërade", 12, "B", None, "Ôst")],
        "s STRING, n INT, l STRING, t STRING, w STRING").withColumn("n", F.col("n").cast("decimal(5,0)"))
    label = address_label(F.col("s"), F.col("n"), F.col("l"), F.col("t"), F.col("w"))
    rows = df.select(label.alias("label"), positional_tokens(label).alias("tok")).collect()
    assert rows[0].label == "Kerkstraat 1  Delft"
    assert [(t.token, t.positions) for t in rows[0].tok] == [("1", [2]), ("delft", [3]), ("kerkstraat", [1])]
    assert rows[1].label == "Kerkstraat 1 a 2 Delft"
    assert rows[2].label is None and rows[2].tok is None
    assert [(t.token, t.positions) for t in rows[3].tok] == [("12", [3]), ("b", [4]), ("rijërade", [1, 2]),
                                                             ("ôst", [5])]


def test_dense_numbers_do_not_depend_on_partitioning(spark):
    data = [(i, None if i % 5 == 0 else f"k{i % 7}", i % 3) for i in range(1, 200)]
    df = spark.createDataFrame(data, "id INT, k STRING, j INT")
    expected = sorted(data, key=lambda r: (r[1] is None, r[1] or "", r[2], r[0]))
    for parts in (1, 7):
        out = number_rows_by(df.repartition(parts), ["k", "j", "id"], name="n", num_partitions=parts + 2)
        got = sorted((r.n, r.id) for r in out.collect())
        assert [n for n, _ in got] == list(range(1, len(data) + 1))
        assert [i for _, i in got] == [r[0] for r in expected]
