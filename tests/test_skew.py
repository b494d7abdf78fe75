"""Salted joins give the same answer as plain ones when one key is hot."""

from pyspark.sql import functions as F

from salesmart.operators.parents import flag_parent


def test_salted_parent_flags_match_plain_join(spark):
    # Invented keys: "hot" holds a third of the rows, some keys are null and
    # some have no parent.
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{i % 50}")
        rows.append((i, key))
    batch = spark.createDataFrame(rows, "LINE_POS long, name string")
    parents = spark.createDataFrame([("hot",)] + [(f"k{i}",) for i in range(0, 50, 2)],
                                    "customer_name string")
    plain = flag_parent(batch, parents, ["name"], ["customer_name"], "known")
    salted = flag_parent(batch, parents, ["name"], ["customer_name"], "known", buckets=16)
    assert salted.columns == plain.columns == ["LINE_POS", "name", "known"]
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
    assert salted.where(F.col("name") == "hot").where(~F.col("known")).count() == 0
    assert salted.where(F.col("name").isNull() & F.col("known")).count() == 0
