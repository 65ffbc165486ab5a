"""A hand-worked fixture of dirty feed lines and the reports it must give.

All titles, people and names here are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from marquee.operators import clean, relate
from marquee.operators.report import format_report_lines
from marquee.operators.self_directed import self_directed_last_credit, self_directed_movies
from marquee.plans.relations import actor_director_credits_from
from tests.helpers import line_table, tsv

TITLES = tsv(
    "tconst|titleType|primaryTitle|originalTitle|isAdult|startYear|endYear|runtimeMinutes|genres",
    "tt01|movie|Dawn|Aube|0|1931|\\N|87|Comedy,Drama",
    "tt02|movie|Dusk|Dusk|0|1940|\\N|95|War",
    "tt03|movie|Early|Early|0|1930|\\N|70|Drama",
    "tt04|movie|Late|Late|0|1941|\\N|70|Drama",
    "tt05|tvMovie|Small|Small|0|1935|\\N|50|Drama",
    "tt06|movie|Undated|Undated|0|\\N|\\N|70|Drama",
    "tt07|movie|Plain|Plain|0|1935|\\N|70|\\N",
    'tt08|movie|Stop|"Stop"; Look, Go|1|1936|\\N|\\N|Crime',
    "tt09|movie|Prefix|Prefix|0|1937|\\N|70|Drama",
    "tt10|movie|Unled|Unled|0|1938|\\N|70|Drama",
    "tt11|movie|Empty|Empty|0|1939|\\N|70|Drama",
    "tt12|movie|Junior|Junior|0|1933|\\N|70|Western",
    "tt13|movie|Broken",
)
CREDITS = [
    "tt01,nm1,Ann Ash",
    "tt01,nm1,Ann Ash",
    "tt01,nm9,Zed Zee",
    "tt02,nm2,Bo Birch",
    "tt02,nm3,Cy Cedar",
    "tt03,nm1,Ann Ash",
    "tt04,nm1,Ann Ash",
    "tt05,nm1,Ann Ash",
    "tt06,nm1,Ann Ash",
    "tt07,nm1,Ann Ash",
    "tt08,nm4,Di Dale",
    "tt08,nm5,\\N",
    "tt09,nm1,Ann Ash",
    "tt10,\\N,No Id",
    "tt12,nm6,Ed Elm, Jr.",
    "tt14,nm7,Flo Fir",
    "tt15,nm8,",
]
CREW = tsv(
    "tconst|directors|writers",
    "tt01|nm1|\\N",
    "tt02|nm3,nm2,nm3|nm2",
    "tt03|nm1|\\N",
    "tt04|nm1|\\N",
    "tt05|nm1|\\N",
    "tt06|nm1|\\N",
    "tt07|nm1|\\N",
    "tt08|nm4,nm5|\\N",
    "tt09|nm11|nm1",
    "tt10|\\N|\\N",
    "tt11|nm1|\\N",
    "tt12|nm6|\\N",
    "tt14|nm7",
    "tt15",
)


def compact_lines():
    """The compact feed: fields 0, 1, 3, 5 and 8 of each 9-field title line."""
    out = []
    for line in TITLES:
        f = line.split("\t")
        if len(f) >= 9:
            out.append("\t".join([f[0], f[1], f[3], f[5], f[8]]))
    return out


@pytest.fixture(scope="module")
def feeds(spark):
    return (
        line_table(spark, TITLES),
        line_table(spark, CREDITS),
        line_table(spark, CREW),
        line_table(spark, compact_lines()),
    )


def lines_of(df):
    return sorted(r[0].replace("\t", "|") for r in df.collect())


def test_main_report(feeds):
    titles, credits, crew, _ = feeds
    got = lines_of(format_report_lines(self_directed_movies(titles, credits, crew), "A"))
    assert got == sorted([
        "|movie,Aube,1931,Comedy,Drama,Ann Ash",
        "|movie,Dusk,1940,War,Bo Birch",
        "|movie,Dusk,1940,War,Cy Cedar",
        '|movie,"Stop"; Look, Go,1936,Crime,Di Dale',
        "|movie,Junior,1933,Western,Ed Elm",
    ])


def test_last_credit_report(feeds):
    titles, credits, crew, _ = feeds
    got = lines_of(format_report_lines(self_directed_last_credit(titles, credits, crew), "A"))
    assert got == sorted([
        "|movie,Dusk,1940,War,Cy Cedar",
        '|movie,"Stop"; Look, Go,1936,Crime,Di Dale',
        "|movie,Junior,1933,Western,Ed Elm",
    ])


EXPECTED_B = [
    "tt01|Aube,nm1,nm1,Comedy,1931",
    "tt02|Dusk,nm2 nm3,nm2,War,1940",
    "tt02|Dusk,nm2 nm3,nm3,War,1940",
    "tt03|,nm1,nm1,,",
    "tt04|,nm1,nm1,,",
    "tt05|,nm1,nm1,,",
    "tt06|,nm1,nm1,,",
    "tt07|Plain,nm1,nm1,,1935",
    'tt08|"Stop"; Look, Go,nm4 nm5,nm4,Crime,1936',
    'tt08|"Stop"; Look, Go,nm4 nm5,nm5,Crime,1936',
    "tt14|,nm7,nm7,,",
]


def test_pairs_report(feeds):
    _, credits, crew, compact = feeds
    got = lines_of(format_report_lines(actor_director_credits_from(compact, credits, crew), "B"))
    assert got == sorted(EXPECTED_B)


def test_pairs_report_with_titles_only(feeds):
    _, credits, crew, compact = feeds
    got = lines_of(format_report_lines(actor_director_credits_from(compact, credits, crew, True), "B"))
    assert got == sorted(line for line in EXPECTED_B if not line.split("|")[1].startswith(","))


def test_unmatched_titles(feeds):
    titles, credits, crew, _ = feeds
    out = relate.unmatched_titles(
        clean.eligible_titles(titles), clean.clean_credits(credits), clean.clean_crew(crew)
    )
    got = {r["title_id"]: (r["has_title"], r["has_credits"], r["has_crew"]) for r in out.collect()}
    assert sorted(got) == ["tt03", "tt04", "tt05", "tt06", "tt07", "tt10", "tt11", "tt14"]
    assert got["tt10"] == (True, False, False)
    assert got["tt11"] == (True, False, True)
    assert got["tt14"] == (False, True, True)


def test_late_lines_replace_earlier_ones(spark):
    titles = line_table(spark, tsv(
        "tt1|movie|A|A|0|1935|\\N|90|Drama",
        "tt1|movie|A|A2|0|1950|\\N|90|Drama",
        "tt2|movie|B|B|0|1936|\\N|90|Drama",
        "tt2|movie|B|B|0|1937|\\N|90|\\N",
    ))
    got = {r["title_id"]: (r["original_title"], r["start_year"]) for r in clean.eligible_titles(titles).collect()}
    # tt1's late line leaves the window, so its earlier eligible line is the latest eligible one.
    assert got == {"tt1": ("A", 1935), "tt2": ("B", 1936)}
    crew = line_table(spark, tsv("tt1|nm1", "tt1|\\N", "tt1|nm2,nm3"))
    assert [r["directors"] for r in clean.clean_crew(crew).collect()] == ["nm2,nm3"]


def test_hot_title_is_answered_in_full(spark):
    n = 3000
    titles = line_table(spark, tsv("tt1|movie|Hot|Hot|0|1936|\\N|90|Drama"))
    credits = line_table(spark, [f"tt1,nm{i},Person {i}" for i in range(n)] + ["tt1,nm7,Person 7"])
    crew = line_table(spark, tsv("tt1|" + ",".join(f"nm{i}" for i in range(0, n, 3))))
    out = self_directed_movies(titles, credits.repartition(16), crew)
    assert out.count() == len(range(0, n, 3))
    assert out.where(F.col("actor_id") == "nm7").count() == 0


def test_director_entries_with_spaces_are_reported_as_near_misses(spark):
    from marquee.operators.self_directed import director_id_near_misses

    credits = line_table(spark, ["tt1,nm2,Bo", "tt1,nm3,Cy", "tt2,nm4,Di", "tt2,nm4,Di"])
    crew = line_table(spark, tsv("tt1|nm3, nm2", "tt2|nm4 ,nm4", "tt3| nm9"))
    got = sorted(tuple(r) for r in director_id_near_misses(credits, crew).collect())
    assert got == [("tt1", " nm2", "nm2", "Bo"), ("tt2", "nm4 ", "nm4", "Di")]


def test_dirty_types_years_headers_and_spellings(spark):
    # Made-up lines with the kinds of dirt the feeds carry.
    titles = line_table(spark, tsv(
        "tconst|titleType|primaryTitle|originalTitle|isAdult|startYear|endYear|runtimeMinutes|genres",
        "tt1|movie|A|A|0|+1935|\\N|90|Drama",
        "tt2|Movie|B|B|0|1935|\\N|90|Drama",
        "tt3|movie |C|C|0|1935|\\N|90|Drama",
        "tconst|titleType|primaryTitle|originalTitle|isAdult|startYear|endYear|runtimeMinutes|genres",
        "tt4|movie|D|D|0| 1935|\\N|90|Drama",
        "tt5|movie|E|E|0|1935.0|\\N|90|Drama",
    ))
    credits = line_table(spark, [
        "tt1,nm1,Ann Ash", "tt1,nm1,ANN ASH", "tt1,nm1,Ann Ash ", "tt1,nm1,Ann Ash",
        "tt2,nm2,Bo", "tt3,nm3,Cy", "tt4,nm4,Di", "tt5,nm5,Ed",
    ])
    crew = line_table(spark, tsv(
        "tconst|directors|writers", "tt1|nm1,nm1|\\N", "tt2|nm2", "tconst|directors|writers",
        "tt3|nm3", "tt4|nm4", "tt5|nm5",
    ))
    got = sorted((r["title_id"], r["start_year"], r["actor_name"]) for r in self_directed_movies(titles, credits, crew).collect())
    assert got == [("tt1", 1935, "ANN ASH"), ("tt1", 1935, "Ann Ash"), ("tt1", 1935, "Ann Ash ")]
