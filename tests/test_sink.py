"""The text sink and versioned tables."""

import os
import tempfile

import pytest

from marquee.sources.sink import OutputExistsError, is_complete, read_report, write_report
from marquee.sources.versioned import VersionExistsError, current_version, publish, read_current

# Odd lines made up for the test: empty, TABs, quotes, repeats, non-Latin text, a lone CR.
ODD_LINES = ["", "a\tb\t", '"quoted", text', "dup", "dup", "Ünïcödé Кино 映画", "carriage\rreturn", "  spaced  "]


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="marquee-sink-"), name)


def test_roundtrip_is_lossless(spark):
    out = fresh("lines")
    df = spark.createDataFrame([(x,) for x in ODD_LINES], "value string").repartition(3)
    write_report(df, out)
    assert is_complete(spark, out)
    assert sorted(r[0] for r in read_report(spark, out).collect()) == sorted(ODD_LINES)


def test_existing_folder_is_refused_and_left_alone(spark):
    out = fresh("lines")
    os.makedirs(out)
    with open(os.path.join(out, "keep.txt"), "w") as fh:
        fh.write("keep\n")
    with pytest.raises(OutputExistsError):
        write_report(spark.createDataFrame([("x",)], "value string"), out)
    assert os.listdir(out) == ["keep.txt"]


def test_resume_moves_an_unfinished_folder_aside_but_refuses_a_finished_one(spark):
    out = fresh("lines")
    os.makedirs(out)
    with open(os.path.join(out, "part-stale"), "w") as fh:
        fh.write("stale line\n")
    df = spark.createDataFrame([("fresh",)], "value string")
    write_report(df, out, resume=True)
    assert [r[0] for r in read_report(spark, out).collect()] == ["fresh"]
    aside = [d for d in os.listdir(os.path.dirname(out)) if ".incomplete-" in d]
    assert len(aside) == 1
    with pytest.raises(OutputExistsError):
        write_report(df, out, resume=True)
    assert [r[0] for r in read_report(spark, out).collect()] == ["fresh"]


def test_failed_write_publishes_nothing(spark):
    from pyspark.sql import functions as F

    out = fresh("lines")
    bad = spark.range(10).select(
        F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id").cast("string")).alias("value")
    )
    with pytest.raises(Exception):
        write_report(bad, out)
    assert not os.path.exists(out)
    write_report(spark.createDataFrame([("ok",)], "value string"), out)
    assert is_complete(spark, out)


def test_versions_replace_atomically(spark):
    table = fresh("table")
    assert read_current(spark, table, "a int").count() == 0
    assert publish(spark.createDataFrame([(1,)], "a int"), table) == 1
    assert publish(spark.createDataFrame([(2,), (3,)], "a int"), table) == 2
    assert current_version(spark, table) == 2
    assert sorted(r[0] for r in read_current(spark, table).collect()) == [2, 3]
    with pytest.raises(VersionExistsError):
        publish(spark.createDataFrame([(9,)], "a int"), table, 2)
    assert sorted(r[0] for r in read_current(spark, table).collect()) == [2, 3]


def test_a_version_without_its_marker_is_not_read(spark, tmp_path):
    import os

    from marquee.sources import versioned

    path = str(tmp_path / "table")
    versioned.publish(spark.range(3), path)
    os.makedirs(f"{path}/v00000002")  # as a publish that stopped halfway leaves it
    assert versioned.current_version(spark, path) == 1
    assert versioned.read_current(spark, path).count() == 3
    assert versioned.publish(spark.range(5), path) == 2
    assert versioned.read_current(spark, path).count() == 5
