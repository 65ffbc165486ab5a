"""Streaming jobs and batch merges on small made-up feeds, including stops and restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from marquee.operators.self_directed import self_directed_movies
from marquee.streaming import read_line_stream
from marquee.streaming.credits import credit_quarantine_stream, self_directed_movies_stream
from marquee.streaming.titles import latest_titles_stream, latest_titles_table, upsert_latest
from marquee.streaming.upsert import answer_table, merge_feed_batch, store_tables
from tests.helpers import line_table, tsv

# All titles, people and names below are made up for the test.
TITLES = tsv(
    "tconst|titleType|primaryTitle|originalTitle|isAdult|startYear|endYear|runtimeMinutes|genres",
    "tt1|movie|One|One|0|1931|\\N|90|Drama",
    "tt2|movie|Two|Two|0|1935|\\N|90|War,Drama",
    "tt3|movie|Three|Three|0|1950|\\N|90|Drama",
)
CREW = tsv("tt1|nm1,nm2", "tt2|nm3", "tt3|nm5")


def folder():
    return tempfile.mkdtemp(prefix="marquee-stream-")


def arrive(spark, base, index, lines, start):
    line_table(spark, lines, start).write.parquet(os.path.join(base, f"arrival-{index:03d}"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_delivers_each_match_once_across_restarts(spark):
    base = folder()
    src, sink, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    titles, crew = line_table(spark, TITLES), line_table(spark, CREW)
    first = ["tt1,nm1,Ann", "tt1,nm9,Zed", "tt2,nm4,Bo"]
    second = ["tt2,nm3,Cy", "tt1,nm1,Ann", "tt3,nm5,Eve", "tt1,nm2,Di", "bad line"]

    def run():
        stream = read_line_stream(spark, f"{src}/*", max_files_per_trigger=1)
        self_directed_movies_stream(stream, titles, crew, sink, ckpt).awaitTermination()

    arrive(spark, src, 0, first, 0)
    run()
    assert len(spark.read.parquet(sink).collect()) == 1
    arrive(spark, src, 1, second, 1000)
    run()
    run()
    got = spark.read.parquet(sink)
    batch = self_directed_movies(titles, line_table(spark, first + second), crew)
    assert rows(got) == rows(batch)
    assert len(rows(got)) == 3


def test_latest_titles_stream_never_lets_an_older_line_win(spark):
    base = folder()
    src, table, ckpt = f"{base}/in", f"{base}/table", f"{base}/ckpt"

    def run():
        stream = read_line_stream(spark, f"{src}/*", max_files_per_trigger=1)
        latest_titles_stream(stream, table, ckpt).awaitTermination()

    line_table(spark, tsv("tt1|movie|New|New|0|1936|\\N|90|Drama"), 500).write.parquet(f"{src}/a-000")
    run()
    late_but_older = tsv("tt1|movie|Old|Old|0|1935|\\N|90|Drama", "tt2|short|S|S|0|1990|\\N|9|Comedy", "tconst|x|x|x|x|x|x|x|x")
    line_table(spark, late_but_older, 10).write.parquet(f"{src}/a-001")
    run()
    got = {r["title_id"]: (r["line_pos"], r["primary_title"]) for r in latest_titles_table(spark, table).read().collect()}
    assert got == {"tt1": (500, "New"), "tt2": (len(late_but_older[0]) + 11, "S")}


def test_small_batch_rewrites_only_its_buckets(spark):
    table = latest_titles_table(spark, f"{folder()}/table")
    row = lambda pos, i, name="Old": (pos, f"tt{i}", "movie", name, name, "0", "1931", None, "90", "Drama")
    batch = lambda *found: spark.createDataFrame(found, table.schema)
    files = lambda: {os.path.join(at, n): os.stat(os.path.join(at, n)).st_mtime_ns for at, _, names in os.walk(f"{table.path}/data") for n in names}
    assert upsert_latest(batch(*(row(i, i) for i in range(300))), table.path, 1)
    before, written = table.folders(), files()
    change = batch(row(1000, 7, "New"), row(1, 8, "Older"), row(1001, 999, "Added"))
    assert upsert_latest(change, table.path, 2)
    touched = table.touched_by(change)
    assert len(before) == 64 and 1 <= len(touched) <= 3
    assert {b for b, _ in table.folders() - before} == touched
    assert {path: time for path, time in files().items() if path in written} == written
    names = {r["title_id"]: r["primary_title"] for r in table.read().collect()}
    assert names == {f"tt{i}": "Old" for i in range(300)} | {"tt7": "New", "tt999": "Added"}
    # The same batch again changes nothing.
    assert not upsert_latest(change, table.path, 2) and table.version == 2


def test_credit_quarantine_stream_splits_every_line_once(spark):
    base = folder()
    lines = ["tt1,nm1,Ann", "tt1,nm1", "", "\\N,nm2,Bo", "tt2,\\N,Cy", "tt3,nm3,Di, Jr.", "tt1,nm1,Ann"]
    arrive(spark, f"{base}/in", 0, lines, 0)
    q1, q2 = credit_quarantine_stream(
        read_line_stream(spark, f"{base}/in/*"), f"{base}/clean", f"{base}/bad", f"{base}/ckpt"
    )
    q1.awaitTermination()
    q2.awaitTermination()
    bad = {r["line_text"]: r["reason"] for r in spark.read.parquet(f"{base}/bad").collect()}
    assert bad == {"tt1,nm1": "too_few_fields", "": "too_few_fields", "\\N,nm2,Bo": "missing_value", "tt2,\\N,Cy": "missing_value"}
    clean = spark.read.parquet(f"{base}/clean")
    assert clean.count() == 3
    assert clean.count() + len(bad) == len(lines)


def test_merges_insert_update_and_delete(spark):
    store = folder() + "/store"
    batches = [
        (TITLES[:3], ["tt1,nm1,Ann", "tt2,nm3,Cy"], CREW[:2]),
        # tt2's crew changes so Cy no longer directs: its match is deleted.
        ([], ["tt1,nm2,Di"], tsv("tt2|nm8")),
        # tt1 gets a late, corrected year: its matches are updated.
        (tsv("tt1|movie|One|One b|0|1932|\\N|90|Drama"), [], []),
    ]
    pos = 0
    seen = [[], [], []]
    for n, parts in enumerate(batches, start=1):
        frames = []
        for i, lines in enumerate(parts):
            frames.append(line_table(spark, lines, pos))
            seen[i].extend((pos + k, line) for k, line in enumerate(lines))
            pos += 10_000
        assert merge_feed_batch(spark, store, n, *frames)
        whole = [spark.createDataFrame(s, "line_pos bigint, line_text string") for s in seen]
        assert rows(answer_table(spark, store)) == rows(self_directed_movies(*whole))
    assert not merge_feed_batch(spark, store, 3, *frames)
    final = rows(answer_table(spark, store))
    assert [(r[0], r[2], r[3], r[5]) for r in final] == [("tt1", "One b", 1932, "nm1"), ("tt1", "One b", 1932, "nm2")]


def test_merge_reads_each_new_line_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(text):
        read.add(1)
        return text

    store, seen = folder() + "/store", F.udf(seen, "string").asNondeterministic()
    # Repeated, short, empty and null lines, and ids that are missing, come in both batches.
    odd = [None, "", "\\N", *tsv("\\N|nm1", "tt1")]
    titles = [*TITLES, TITLES[1], *odd, *tsv("\\N|movie|No id|No id|0|1931|\\N|90|Drama")]
    credits = ["tt1,nm1,Ann", "tt1,nm1,Ann", "tt1,nm2,", "tt2,nm3,Cy", "\\N,nm1,Ann", "tt2,\\N,Cy", *odd]
    crew = [*CREW, CREW[0], *odd]
    for n, positions in enumerate((range(100), range(100, 200)), start=1):
        batch = [spark.createDataFrame(list(zip(positions, lines)), "line_pos bigint, line_text string") for lines in (titles, credits, crew)]
        read.value = 0
        assert merge_feed_batch(spark, store, n, *(lines.withColumn("line_text", seen("line_text")) for lines in batch))
        assert read.value == len(titles) + len(credits) + len(crew)
        assert rows(answer_table(spark, store)) == rows(self_directed_movies(*batch))
    assert [(r[0], r[5], r[6]) for r in rows(answer_table(spark, store))] == [("tt1", "nm1", "Ann"), ("tt2", "nm3", "Cy")]


def test_stopped_merge_is_finished_by_running_it_again(spark):
    store = folder() + "/store"
    batch = [line_table(spark, lines) for lines in (TITLES, ["tt1,nm1,Ann", "tt2,nm3,Cy"], CREW)]
    # The credits of the batch are stored already, the answer is not.
    new = spark.createDataFrame([("tt1", "nm1", "Ann"), ("tt2", "nm3", "Cy")], "title_id string, actor_id string, actor_name string")
    store_tables(spark, store)["credits"].append(new, 1)
    assert merge_feed_batch(spark, store, 1, *batch)
    assert rows(answer_table(spark, store)) == rows(self_directed_movies(*batch))


def test_stored_pairs_are_read_as_buckets(spark):
    from marquee.streaming.credits import stored_directing_pairs

    pairs = spark.createDataFrame([("tt1", "nm1", "x"), ("tt2", "nm2", "y")], "title_id string, actor_id string, t string")
    stored = stored_directing_pairs(pairs)
    assert rows(stored) == rows(pairs)
    credits = spark.createDataFrame([("tt1", "nm1"), ("tt3", "nm3")], "title_id string, actor_id string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = credits.join(stored, ["title_id", "actor_id"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert rows(joined) == [("tt1", "nm1", "x")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1
