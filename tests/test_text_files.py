"""Raw text files read into line tables, whatever their line breaks and however they are split."""

import random

import pytest

from marquee.plans.ingest import ingest_text_files, main
from marquee.plans.feeds import scan_credits
from marquee.sources.text_files import files_end_to_end, read_text_files
from marquee.sources.versioned import current_version

# Made-up pieces of a file: characters of one to four bytes, characters that other readers take for line breaks, and breaks.
PIECES = ["a", "bc\t", '"', "é", "漢", "\U0001f600", " ", "\x85", "\x0b", "\x0c", "\n", "\n", "\r\n", "\r\n", "\r"]
MARK = b"\xef\xbb\xbf"


def plain_lines(data, start):
    """Position and text of every line, read byte by byte."""
    found, at = [], len(MARK) if data.startswith(MARK) else 0
    line, text = 0, at
    while at < len(data):
        size = 2 if data[at : at + 2] == b"\r\n" else 1
        if data[at : at + 1] in (b"\r", b"\n"):
            found.append((start + line, data[text:at].decode()))
            line = text = at + size
        at += size
    return found + ([(start + line, data[text:].decode())] if text < len(data) else [])


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    draw, folder, found = random.Random(3), tmp_path_factory.mktemp("text"), []
    texts = ["", "no break", "\n", "\r\n\r\n", "a\rb\r", *("".join(draw.choices(PIECES, k=60)) for _ in range(7))]
    for i, text in enumerate(texts):
        path = folder / f"part {i},[x].txt"
        path.write_bytes(MARK * (i % 2) + text.encode())
        found.append((str(path), 1000 * i))
    return found


@pytest.mark.parametrize("split_bytes", [None, 1, 7])
def test_splits_change_no_line_and_no_position(spark, files, split_bytes):
    want = [line for path, start in files for line in plain_lines(open(path, "rb").read(), start)]
    assert sorted(map(tuple, read_text_files(spark, files, split_bytes).collect())) == want


def test_tables_of_all_feeds_are_one_version(spark, tmp_path):
    for name, text in {"a1": "t1,n1,Ann\r\nt2,n2,Bo", "a2": "t3,n3,Cy\n", "c1": "t1\tn1\n"}.items():
        (tmp_path / name).write_text(text, newline="")
    target = str(tmp_path / "tables")
    actors, crew = (files_end_to_end(spark, f"{tmp_path}/{letter}*") for letter in "ac")
    folder = ingest_text_files(spark, {"title_actors": actors, "title_crew": crew}, target)
    got = {r["line_pos"]: r["actor_name"] for r in scan_credits(spark, folder).collect()}
    assert got == {0: "Ann", 11: "Bo", 19: "Cy"}
    with pytest.raises(Exception, match="gone"):
        ingest_text_files(spark, {"title_actors": actors, "title_crew": [(str(tmp_path / "gone"), 0)]}, target)
    assert current_version(spark, target) == 1


def test_command_needs_files_and_feeds(tmp_path):
    with pytest.raises(SystemExit):
        main(["lines", str(tmp_path)])


def test_no_files_give_an_empty_table(spark):
    assert read_text_files(spark, []).collect() == []
