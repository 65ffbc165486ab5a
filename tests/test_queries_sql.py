"""Every job with a reference SQL statement returns exactly the rows DuckDB gives for it."""

import importlib

import pytest

from tests.compare import assert_same_rows

JOBS = {
    "self_directed": [
        "self_directed_movies", "self_directed_last_credit", "self_directed_titles", "director_id_near_misses",
        "self_directed_exclusions",
    ],
    "relations": [
        "actor_director_credits", "actor_director_credits_titled", "join_title_credits_crew",
        "credits_by_directors", "titles_with_credits_and_crew", "intersect_actor_director",
        "attach_title_or_blank", "union_tagged_sources", "cogroup_by_title", "unmatched_titles",
    ],
    "feeds": [
        "scan_titles", "scan_titles_compact", "scan_credits", "scan_credits_exact", "scan_crew",
        "filter_field_count", "null_marker_to_null", "drop_header_rows", "drop_incomplete_rows",
        "filter_title_type", "filter_year_range", "eligible_titles", "last_row_per_key",
    ],
    "lists": [
        "split_id_list", "explode_directors", "redelimit_id_list", "director_list_per_title",
        "actor_set_per_title", "first_genre",
    ],
    "profiles": [
        "orphan_credits", "crew_without_title", "year_parse_failures", "missing_marker_profile",
        "field_count_profile", "feed_line_quarantine", "feed_validation_summary",
        "conflicting_title_rows", "duplicate_credit_lines", "conflicting_crew_rows",
    ],
    "stats": [
        "cast_size_per_title", "actor_credit_counts", "actor_name_variants", "director_title_counts",
        "multi_role_persons", "co_directed_titles", "genre_year_counts", "self_directed_share_by_year",
        "self_directed_by_genre", "acting_director_summary", "top_cast_titles",
    ],
    "reports": [
        "self_directed_movies_report", "self_directed_last_credit_report", "actor_director_credits_report",
        "write_report_roundtrip", "format_report_lines_both",
    ],
    "catalog": [
        "title_catalog", "director_actor_collaborations", "person_catalog", "title_feed_differences", "title_relinks",
    ],
    "ingest": ["ingest_titles_table", "ingest_credits_table", "ingest_crew_table"],
}
CASES = [(m, j) for m, jobs in JOBS.items() for j in jobs]


@pytest.mark.parametrize("module,job", CASES, ids=[j for _, j in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, module, job, scale, request):
    from tests.conftest import data_folder

    folder = data_folder(scale)
    mod = importlib.import_module(f"marquee.plans.{module}")
    df = getattr(mod, job)(spark, folder)
    assert_same_rows(df, folder, getattr(mod, job.upper() + "_SQL"))
