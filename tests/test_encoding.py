"""Encoding of categorical columns with few and with very many values."""

from pyspark.sql import functions as F

from accountscope.operators.encoding import CategoricalEncoder


def test_long_vocabularies_give_the_same_codes(spark):
    values = ["b", " b", "B", "a", "", "b", None, "\u00e9", "Z"] + [f"v{i}" for i in range(10)]
    rows = spark.createDataFrame([(i, v, "xyz"[i % 3], "pq"[i % 2]) for i, v in enumerate(values)], "id long, many string, tier string, flag string")
    listed, joined = CategoricalEncoder(["many", "tier", "flag"]).fit(rows), CategoricalEncoder(["many", "tier", "flag"], listed_levels=2).fit(rows)
    assert (list(joined.tables), list(joined.codes), list(listed.tables)) == (["many"], ["flag"], [])
    # A value that came later has no code.
    rows = rows.unionByName(spark.createDataFrame([(99, "new", "x", "p")], rows.schema))
    found, want = (sorted(e.transform(rows).collect()) for e in (joined, listed))
    assert found == want and listed.transform(rows).columns == joined.transform(rows).columns == ["id", "many", "tier_y", "tier_z", "flag"]
    order = sorted({v for v in values if v is not None}, key=str.encode)
    assert [r.many for r in found] == [None if v is None else order.index(v) for v in values] + [None]


def test_a_million_values_are_coded_by_a_join(spark):
    rows = spark.range(1_000_000).select("id", F.format_string("%07d", "id").alias("name"))
    encoder = CategoricalEncoder(["name"]).fit(rows)
    assert not encoder.codes
    coded = encoder.transform(rows).agg(F.count_if(F.col("name") == F.col("id")).alias("right"), F.count(F.lit(1)).alias("rows")).first()
    assert tuple(coded) == (1_000_000, 1_000_000)
