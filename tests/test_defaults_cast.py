"""Casting with defaults: junk to 0, bad array elements dropped, truthy words, text forms."""

from __future__ import annotations

from ledgerline.operators.schema import cast_with_defaults


def test_defaults_on_junk(spark):
    rows = [("12.5", " 7 ", "3.7", ["1", "x", None, "2.9"], "Yes", None, {"a": None}),
            ("abc", "1e3", None, None, "off", True, None),
            (None, "", "NaN", ["nan", "4"], None, False, {"b": "1"})]
    df = spark.createDataFrame(rows, "d string, i string, n string, arr array<string>, flag string, b boolean, "
                                     "m map<string,string>")
    schema = [("d", "double", False), ("i", "bigint", False), ("n", "double", True), ("arr", "array<bigint>", False),
              ("flag", "boolean", False), ("b", "boolean", False), ("m", "map<string,string>", False),
              ("d_nullable", "double", True), ("missing", "bigint", False), ("arr_text", "string", False)]
    out = cast_with_defaults(df.withColumn("arr_text", df["arr"]).withColumn("d_nullable", df["d"]), schema)
    got = [r.asDict() for r in out.collect()]
    assert [r["d"] for r in got] == [12.5, 0.0, 0.0]
    assert [r["i"] for r in got] == [7, 0, 0]
    assert got[0]["n"] == 3.7 and got[1]["n"] is None
    assert [r["arr"] for r in got] == [[1, 2], [], [4]]
    assert [r["flag"] for r in got] == [True, False, False]
    assert [r["b"] for r in got] == [False, True, False]
    assert [r["m"] for r in got] == [{"a": ""}, {}, {"b": "1"}]
    assert [r["d_nullable"] for r in got] == [12.5, 0.0, None]
    assert [r["missing"] for r in got] == [0, 0, 0]
    assert got[0]["arr_text"] == '["1","x",null,"2.9"]' and got[1]["arr_text"] == ""
