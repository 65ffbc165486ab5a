"""Batch jobs run the way a scheduler runs them: paths in, files out, exit status."""

import os
import subprocess
import sys
import tempfile

from marquee.plans.ingest import ingest_feed
from marquee.sources.feeds import Feeds
from marquee.sources.versioned import current_version, read_current

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run_cli(*args):
    env = dict(os.environ, PYTHONPATH=ROOT)
    cmd = [sys.executable, "-m", "marquee.plans.reports", *args, "--master", "local[2]"]
    return subprocess.run(cmd, env=env, capture_output=True, text=True, timeout=600)


def test_report_command_writes_once_and_fails_on_an_existing_folder(tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="marquee-cli-"), "report")
    paths = [os.path.join(tiny, f"{t}.parquet") for t in ("title_basics", "title_actors", "title_crew")]
    first = run_cli("self_directed_movies", *paths, out)
    assert first.returncode == 0, first.stderr[-2000:]
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    lines = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name), encoding="utf-8") as fh:
                lines.extend(fh.read().splitlines())
    assert lines and all(line.startswith("\t") for line in lines)
    second = run_cli("self_directed_movies", *paths, out)
    assert second.returncode != 0
    assert "output folder exists" in second.stderr


def test_report_command_fails_on_a_missing_input(tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="marquee-cli-"), "report")
    missing = os.path.join(tiny, "no_such_feed.parquet")
    result = run_cli("self_directed_movies", missing, missing, missing, out)
    assert result.returncode != 0
    assert not os.path.exists(out)


def test_ingest_rerun_publishes_a_new_version(spark, tiny):
    base = tempfile.mkdtemp(prefix="marquee-ingest-")
    lines = Feeds(spark, tiny).lines("title_crew")
    assert ingest_feed(spark, "title_crew", lines, base) == 1
    first = sorted(map(tuple, read_current(spark, base, part="table").collect()))
    assert ingest_feed(spark, "title_crew", lines, base) == 2
    assert current_version(spark, base) == 2
    assert sorted(map(tuple, read_current(spark, base, part="table").collect())) == first
    reasons = {r["reason"] for r in read_current(spark, base, part="quarantine").collect()}
    assert "header" in reasons


def test_ingest_command_publishes_versions(tiny):
    base = tempfile.mkdtemp(prefix="marquee-ingest-cli-")
    env = dict(os.environ, PYTHONPATH=ROOT)
    lines = os.path.join(tiny, "title_actors.parquet")
    cmd = [sys.executable, "-m", "marquee.plans.ingest", "title_actors", lines, f"{base}/t", "--master", "local[2]"]
    first = subprocess.run(cmd, env=env, capture_output=True, text=True, timeout=600)
    assert first.returncode == 0, first.stderr[-2000:]
    assert "published version 1" in first.stdout
    second = subprocess.run(cmd, env=env, capture_output=True, text=True, timeout=600)
    assert "published version 2" in second.stdout
    bad = subprocess.run([*cmd[:3], "title_actors", os.path.join(tiny, "missing.parquet"), f"{base}/t2"],
                         env=env, capture_output=True, text=True, timeout=600)
    assert bad.returncode != 0
