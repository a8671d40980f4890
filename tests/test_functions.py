from pyspark.sql import functions as F

from pitwall.functions import (
    NATIONALITY_REGIONS, is_decimal_text, is_integer_text, is_iso_date_text, join_names,
    nationality_region, title_case,
)


def test_title_case_keeps_hyphen_and_apostrophe_words_lower(spark):
    df = spark.createDataFrame([("ab-CD",), ("o'neil mcKAY",), (" lead",), (None,)], "s string")
    out = [r[0] for r in df.select(title_case("s")).collect()]
    assert out == ["Ab-cd", "O'neil Mckay", " Lead", None]


def test_join_names_skips_nulls(spark):
    df = spark.createDataFrame([("a", "b"), (None, "b"), (None, None)], "g string, f string")
    assert [r[0] for r in df.select(join_names(" ", "g", "f")).collect()] == ["a b", "b", ""]


def test_typed_cell_checks(spark):
    cells = ["12", "-3", "+4", "12.5", "1e3", "45,12", "N 45.1", "n/a", "2024-02-30", "2024-02-29",
             "12/03/2024", "99999999999"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    rows = df.select("c", is_integer_text("c").alias("i"), is_decimal_text("c").alias("d"),
                     is_iso_date_text("c").alias("t")).collect()
    got = {r["c"]: (r["i"], r["d"], r["t"]) for r in rows}
    assert got["12"] == (True, True, False)
    assert got["12.5"] == (False, True, False)
    assert got["1e3"][1] is True
    assert got["45,12"][1] is False and got["N 45.1"][1] is False and got["n/a"][1] is False
    assert got["2024-02-30"][2] is False and got["2024-02-29"][2] is True
    assert got["12/03/2024"][2] is False
    assert got["99999999999"][0] is False


def test_lookup_has_45_exact_spellings(spark):
    lookup = nationality_region(spark)
    assert lookup.count() == 45 == sum(len(v) for v in NATIONALITY_REGIONS.values())
    assert lookup.where(F.col("nationality") == "Argentine-italian").first()["region"] == "Europe"
    assert lookup.select("nationality").distinct().count() == 45
