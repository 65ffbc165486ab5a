"""Changes between two versions of the main answer."""

from marquee.operators.self_directed import answer_changes, self_directed_movies
from marquee.plans import self_directed
from marquee.sources.feeds import Feeds

KEY = ("title_id", "actor_id", "actor_name")


def test_changes_are_the_keys_of_one_snapshot(spark, small):
    f = Feeds(spark, small)
    old = self_directed_movies(*(f.lines(f"{t}_prior") for t in ("title_basics", "title_actors", "title_crew")))
    new = self_directed.self_directed_movies(spark, small)
    before, after = ({tuple(r[k] for k in KEY): tuple(r) for r in df.collect()} for df in (old, new))
    want = {("added", *after[k]) for k in after.keys() - before.keys()}
    want |= {("removed", *before[k]) for k in before.keys() - after.keys()}
    rows = self_directed.self_directed_movies_diff(spark, small).collect()
    assert len(rows) == len(want) > 0 and {tuple(r) for r in rows} == want
    assert answer_changes(new, new).count() == 0


def test_a_changed_year_is_no_change_and_a_new_spelling_is_two(spark):
    schema = "title_id string, start_year int, actor_id string, actor_name string"
    old = spark.createDataFrame([("t1", 1931, "n1", "Ann"), ("t2", 1932, "n2", "Bo")], schema)
    new = spark.createDataFrame([("t1", 1933, "n1", "Ann"), ("t2", 1932, "n2", "BO")], schema)
    got = {tuple(r) for r in answer_changes(old, new).collect()}
    assert got == {("removed", "t2", 1932, "n2", "Bo"), ("added", "t2", 1932, "n2", "BO")}
