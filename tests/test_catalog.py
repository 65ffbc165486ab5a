"""The title catalog, its publishing, and changes between two snapshots."""

import pytest
from pyspark.sql import functions as F

from marquee.operators import catalog
from marquee.plans.catalog import publish_catalog
from marquee.sources.versioned import publish_together, read_current


def lines(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_pos bigint, line_text string")


def title(title_id, name="A", year="1931"):
    return "\t".join([title_id, "movie", name, name, "0", year, "\\N", "90", "Drama"])


@pytest.fixture(scope="module")
def snapshots(spark):
    """Made-up feeds: t1 keeps its data but changes cast, t2 goes, t3 comes, t4 stays, t5 changes its year."""
    old = (
        lines(spark, title("t1"), title("t2"), title("t4"), title("t5")),
        lines(spark, "t1,n1,Ann", "t1,n2,Bo", "t4,n1,Ann"),
        lines(spark, "t1\tn1\t\\N", "t2\tn1\t\\N", "t4\tn1\t\\N"),
    )
    new = (
        lines(spark, title("t1"), title("t3"), title("t4"), title("t5", year="1932")),
        lines(spark, "t1,n1,Ann", "t1,n2,BO", "t1,n3,Cy", "t1,n3,Cy", "t4,n1,Ann", "t4,n1,Ann", "broken"),
        lines(spark, "t1\tn1,n1\t\\N", "t3\tn9\t\\N", "t4\tn1\t\\N"),
    )
    return old, new


def test_changes_between_snapshots(snapshots):
    old, new = snapshots
    want = {
        ("t1", "same", "changed", 2, 1),
        ("t2", "removed", "removed", 0, 0),
        ("t3", "added", "added", 0, 0),
        ("t5", "changed", "same", 0, 0),
    }
    assert sorted(map(tuple, catalog.catalog_changes(old, new).collect())) == sorted(want)
    swapped = {"added": "removed", "removed": "added"}
    back = {(t, swapped.get(a, a), swapped.get(b, b), n, m) for t, a, b, m, n in want}
    assert {tuple(r) for r in catalog.catalog_changes(new, old).collect()} == back
    assert catalog.catalog_changes(new, new).isEmpty()


def test_catalog_and_quarantine_are_one_version(spark, snapshots, tmp_path):
    old, new = snapshots
    path = str(tmp_path / "catalog")
    assert publish_catalog(*old, path) == 1
    # A second table that fails while it is written leaves the first version in place.
    failing = new[0].select(F.raise_error(F.lit("stopped on purpose")).alias("x"))
    with pytest.raises(Exception, match="stopped on purpose"):
        publish_together({"catalog": catalog.title_catalog(*new), "quarantine": failing}, path)
    assert {r["title_id"] for r in read_current(spark, path, part="catalog").collect()} == {"t1", "t2", "t4", "t5"}
    assert publish_catalog(*new, path) == 2
    rows = {r["title_id"]: r for r in read_current(spark, path, part="catalog").collect()}
    assert tuple(rows["t1"])[3:] == (1931, ["Drama"], ["n1"], 3, ["n1"])
    assert tuple(rows["t5"])[3:] == (1932, ["Drama"], [], 0, [])
    rejected = read_current(spark, path, part="quarantine").collect()
    assert [(r["feed"], r["line_text"], r["reason"]) for r in rejected] == [("title_actors", "broken", "too_few_fields")]


def test_collaborations_count_shared_titles(snapshots):
    _, new = snapshots
    got = {tuple(r) for r in catalog.director_actor_collaborations(*new).collect()}
    assert got == {("n1", "n2", 1, 1931, 1931), ("n1", "n3", 1, 1931, 1931)}


def test_person_catalog_joins_people_to_titles_once(spark):
    # Made-up feeds: titles without genres, years or a title row, repeated credits, and lines that are null or broken.
    genres = lambda title_id, text, year="1931": "\t".join([title_id, "movie", "A", "A", "0", year, "\\N", "90", text])
    titles = lines(spark, genres("t1", "War,Drama,,War"), genres("t2", "\\N", "1940"), genres("t3", ",", "19x0"), genres("t4", "Drama", "1950"), None, "", "t5")
    credits = lines(spark, "t1,n1,Ann", "t1,n1,Ann", "t1,n1,Bo", "t2,n1,Bo", "t3,n2,Cy", "t9,n3,Di", "t4,n4,,", "t4,n4,,x", "\\N,n5,Ed", None, "")
    crew = lines(spark, "t1\tn1,n1,\\N\t\\N", "t4\tn1,n6", "t2\t\\N", None, "")
    people = catalog.person_catalog(titles, credits, crew)
    plan = people._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, people.collect())) == [
        ("n1", "Bo", 2, 2, 1, 1931, 1931, 1950, ["Drama", "War"]),
        ("n2", "Cy", 1, 0, 0, None, None, None, []),
        ("n3", "Di", 1, 0, 0, None, None, None, []),
        ("n4", None, 1, 0, 0, 1950, None, 1950, ["Drama"]),
        ("n6", None, 0, 1, 0, None, 1950, 1950, ["Drama"]),
    ]
    joins = [line for line in plan.splitlines() if "Join" in line and "[title_id" in line]
    assert len(joins) == 1
    # Of the titles, only years and genres are carried along.
    assert "primary_title" not in plan
