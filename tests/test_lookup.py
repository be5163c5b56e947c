from squarebook.operators import lookup
from tests.support.compare import values


def test_anti_join_keeps_prefilter_false_positives(spark, monkeypatch, either_size):
    monkeypatch.setattr(lookup, "_FILTER_CELLS", 8)
    df = spark.range(1000).selectExpr("-id AS value", "nullif(id, 0) AS key")
    excluded_keys_df = df.filter("value % 5 = 0").select("key")

    assert (
        excluded_keys_df.count()
        < lookup.prefilter_by_keys(df, excluded_keys_df).count()
        < df.count()
    )
    expected = [(-key, key) for key in range(1000) if key % 5]
    assert values(lookup.anti_join_keys(df, excluded_keys_df)) == [
        *sorted(expected),
        (0, None),
    ]
