from pyspark.sql import functions as F

from marquee.functions import (
    field_count,
    first_genre,
    id_list,
    ids_without_marker,
    ids_without_trimmed_marker,
    missing_to_null,
    parse_year,
    split_fields,
)


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr.alias("r")).first()["r"]


def test_split_drops_trailing_empty_fields_only(spark):
    assert one(spark, split_fields("v", "\t"), "a\tb\t\t") == ["a", "b"]
    assert one(spark, split_fields("v", "\t"), "a\t\tb") == ["a", "", "b"]
    assert one(spark, split_fields("v", ","), "tt1,nm1,") == ["tt1", "nm1"]


def test_empty_and_separator_only_lines_have_no_fields(spark):
    assert one(spark, field_count("v", "\t"), "") == 0
    assert one(spark, field_count("v", "\t"), "\t\t") == 0
    assert one(spark, field_count("v", ","), " ") == 1


def test_quotes_are_ordinary_text(spark):
    assert one(spark, split_fields("v", ","), '"Ann, Jr."') == ['"Ann', ' Jr."']


def test_missing_marker_only_as_whole_field(spark):
    assert one(spark, missing_to_null("v"), "\\N") is None
    assert one(spark, missing_to_null("v"), "\\N ") == "\\N "
    assert one(spark, missing_to_null("v"), "a\\Nb") == "a\\Nb"
    assert one(spark, missing_to_null("v"), "") == ""


def test_years_are_ascii_integers(spark):
    assert one(spark, parse_year("v"), "1935") == 1935
    assert one(spark, parse_year("v"), "+1935") == 1935
    assert one(spark, parse_year("v"), "-5") == -5
    for bad in [" 1935", "1935.0", "1930s", "", "1935 ", "١٩٣٥", "1935\r"]:
        assert one(spark, parse_year("v"), bad) is None, bad


def test_id_lists(spark):
    assert one(spark, id_list("v"), "nm3,nm2,nm3") == ["nm3", "nm2", "nm3"]
    assert one(spark, id_list("v"), "nm1,,nm2,") == ["nm1", "nm2"]
    assert one(spark, id_list("v"), "") == []
    assert one(spark, id_list("v"), "nm1, nm2") == ["nm1", " nm2"]
    assert one(spark, ids_without_marker("v"), "nm1,\\N, \\N") == ["nm1", " \\N"]
    assert one(spark, ids_without_trimmed_marker("v"), "nm1,\\N, \\N ,nm2") == ["nm1", "nm2"]


def test_first_genre(spark):
    assert one(spark, first_genre("v"), "Comedy,Drama") == "Comedy"
    assert one(spark, first_genre("v"), "War") == "War"
    assert one(spark, first_genre(F.col("v")), None) is None
