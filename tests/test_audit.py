from scorebook.plans import audit


def test_breakdowns_compare_by_value(spark):
    stored = spark.createDataFrame([(2026, "k1", '{"b": 1, "a": [1, 2]}'), (2026, "k2", '{"a": 1}'),
                                    (2026, "k3", None)], "year int, key string, score_breakdown string")
    batch = spark.createDataFrame([(2026, "k1", '{"a":[1,2],"b":1}'), (2026, "k2", '{"a": 2}'),
                                   (2026, "k3", None), (2026, "k4", "{}")],
                                  "year int, key string, score_breakdown string")
    r = audit.keyed_diff(stored, batch, "key", ("score_breakdown",)).first()
    assert (r["added"], r["removed"], r["changed"], r["unchanged"]) == (1, 0, 1, 2)
