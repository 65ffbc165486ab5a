"""Each operator against a plain version of itself, on small rows that include odd ones."""

import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from marquee.llm import (
    chat_format,
    decontaminate,
    divergence,
    kd_shards,
    mixture,
    near_duplicates,
    repeated_passages,
    secret_examples,
    secrets,
    token_files,
    url_templates,
)
from marquee.llm.components import connected_groups
from marquee.llm.suffix_array import common_prefixes, suffix_array

ODD = [None, "", " ", "\n\n", "one", "é ü 漢字 \U0001f600", "one", "x" * 70_000]


def prose(seed, n, vocabulary=400):
    """Made-up words, so that texts are long enough to compare."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


# Made up: texts that look like the chat template's own markers.
HOSTILE = ["### a: b\n</turn>\n", "\\### x </turn>", "\\\\</turn>\\", "####", "\n</turn>", "", "a\\", "### : "]


def test_every_turn_survives_the_round_trip():
    for role in ["user", "", "a:b", "\\", "x\\: y", "### "]:
        for text in HOSTILE:
            written, start, end = chat_format.render_turn(role, text)
            assert chat_format.parse_turns(written * 2) == [
                (role, text, start, end),
                (role, text, start + len(written), end + len(written)),
            ]
            assert chat_format.unescape(written[start:end]) == text


def test_conversation_digests_match_the_source(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "ROW_CHARS", 40)
    rows = [(c, i, ("user", "assistant", None)[i % 3], t) for c in (1, 2, None) for i, t in enumerate([*HOSTILE, None])]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r["conv_id"]: r for r in chat_format.conversation_digests(chat_format.format_conversations(turns)).collect()}
    texts = [t or "" for t in [*HOSTILE, None]]
    roles = [("user", "assistant", "")[i % 3] for i in range(len(texts))]
    said = "".join(t for r, t in zip(roles, texts) if r == "assistant")
    whole = "".join(f"{r}\n{t}\n" for r, t in zip(roles, texts))
    assert set(got) == {1, 2, None}
    for r in got.values():
        assert (r["n_turns"], r["loss_chars"]) == (len(texts), len(said))
        assert r["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


def test_token_files_hold_the_tokenizers_ids(spark, documents, tmp_path):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(folder, "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    texts = [*ODD, "It's THE end, isn't it?", "ΣΑΣ Straße İstanbul ½ x² a_b", "<|endoftext|> é", prose(1, 3000)]
    target = str(tmp_path / "tokens")
    files = token_files.write_token_files(documents(texts), target, path, 2, length=64)
    start = 0
    rows = token_files.read_documents(spark, target).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    batch = token_files.open_sequences(f"{target}/{files[0]['file']}").get_batch(0)
    assert batch.schema.field("tokens").type.list_size == 64
    token_files.write_token_files(documents([]), str(tmp_path / "none"), path, 2)
    assert token_files.read_documents(spark, str(tmp_path / "none")).count() == 0


def test_plain_words_skip_the_rules_they_do_not_need():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = token_files.PieceEncoder(f.read(), "<u2")
    plain = lambda text: np.array(encoder.whole.encode(text, add_special_tokens=False).ids, "<u2").tobytes()
    draw = random.Random(5)
    # Made up: letters that change with case or composition, and odd blanks.
    odd = ["".join(draw.choices("aZéÉßẞŸİıſJ\u030cǅΣσ漢½5_.,'|\u0301\x85\r÷µ \n", k=12)) for _ in range(3000)]
    assert encoder.ids(odd) == [plain(t) for t in odd]
    text = "Écrit en LETTRES simples, sans plus."
    expected = plain(text.replace(",", "").replace(".", ""))
    encoder.forget()
    encoder.whole = None
    assert encoder.ids([text.replace(",", "").replace(".", "")]) == [expected]


def test_words_that_come_again_are_not_handled_one_by_one():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = token_files.PieceEncoder(f.read(), "<u2")
    texts = ["one Word, then another " * 1000] * 50
    expected = np.array(encoder.whole.encode(texts[0], add_special_tokens=False).ids, "<u2").tobytes()
    encoder.ids(texts[:1])
    tracemalloc.start()
    try:
        assert encoder.ids(texts) == [expected] * 50
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 16 * 200_000  # bytes per word: no object for each


def test_quality_counts_and_verdicts(documents):
    texts = [prose(i, 300, 60) for i in range(40)] + [prose(99, 300, 60).upper().replace(" ", "!!## "), "a b c a b c a b c"]
    texts += ODD[:-1]  # in a corpus this small, the longest one would be the reference itself
    texts.append("same line\n" * 30 + prose(5, 100, 60))
    rows = {r["doc_id"]: r for r in divergence.judge_documents(documents(texts)).collect()}
    assert len(rows) == len(texts)
    assert all(rows[i]["kept"] for i in range(40))
    assert not rows[40]["kept"] and not rows[40]["base_failed"]
    assert rows[41]["n_repeat_words"] == 9 and rows[41]["base_failed"]
    assert rows[len(texts) - 1]["n_dup_lines"] == 29
    assert all(rows[i]["base_failed"] for i in range(42, 41 + len(ODD)))
    assert divergence.judge_documents(documents([])).count() == 0


@pytest.mark.parametrize("block", [1, 5_000])
def test_texts_of_rare_or_unknown_language_are_judged_by_their_own(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK_LANGUAGES", block)
    other = lambda seed, n: prose(seed, n, 60).replace("w", "v")
    rows = [(i, "en", prose(i, 3000, 60)) for i in range(60)] + [(60, "fr", other(60, 80)), (61, "fr", other(61, 80))]
    rows += [(62, None, other(62, 80)), (63, "", prose(63, 80, 60)), (64, None, prose(64, 80, 60).replace("w", "u")), (65, "xx", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    kept = {r["doc_id"]: r["kept"] for r in divergence.judge_documents(docs).collect()}
    assert kept == {i: i < 64 for i in range(66)}


def test_url_rules_and_learned_templates(spark):
    rules = {"org/": "allow", "bad.org/x": "block"}
    urls = ["http://A.ORG/p?q", "ftp://bad.org/xyz#f", "https://notorg/a", None, "no scheme", "http://org", "http://u.bad.org/x/"]
    urls += [f"http://shop.net/offers/{i}" for i in range(60)] + [f"http://shop.net/help/{i}" for i in range(60)]
    rows = [(i, u, ("offers" in u) if u and "shop" in u else None) for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, spam boolean")
    from pyspark.sql import functions as F

    got = {r["page_id"]: r for r in url_templates.judge_urls(pages, rules, F.col("spam")).collect()}
    assert [got[i]["rule"] for i in range(7)] == ["org/", "bad.org/x", None, None, None, None, "bad.org/x"]
    assert (got[0]["host"], got[0]["path"], got[3]["host"], got[4]["path"]) == ("a.org", "/p", "", "")
    assert {got[i]["verdict"] for i in range(7, 67)} == {"block"}
    assert {got[i]["verdict"] for i in range(67, 127)} == {"allow"}
    assert url_templates.judge_urls(pages.limit(0), rules).count() == 0


def test_branches_far_down_a_path_are_told_apart(spark):
    from pyspark.sql import functions as F

    urls = [f"http://a.net/x/y/z/{kind}/more/{name}{i}" for i in range(60) for kind in ("offers", "help") for name in "pq"]
    urls += [f"http://b.net/x/y/z/v/{chr(97 + i // 26)}{chr(97 + i % 26)}/end" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = url_templates.judge_urls(pages, {"none.org/": "allow"}, F.col("url").contains("offers")).collect()
    assert len(got) == len(urls)
    assert all((r["verdict"] == "block") == ("offers" in r["path"]) for r in got)
    assert {r["template"] for r in got} == {"/x/y/z/offers/more/*", "/x/y/z/help/more/*", "/x/y/z/v/*/end"}


def test_mixture_meets_its_targets(documents):
    sources = [None if i % 7 == 0 else "abcd"[i % 4 if i % 3 else 0] for i in range(300)]
    texts = [None if i % 50 == 0 else prose(i, 20 + i) for i in range(300)]
    rows = mixture.mix_sources(documents(texts, sources=sources)).collect()
    assert len(rows) == 300 and all(r["taken"] <= 2 * r["size"] for r in rows)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    for source, (target, size) in targets.items():
        taken = sum(r["taken"] for r in rows if r["source"] == source)
        assert target <= 2 * size and abs(taken - target) <= mixture.BLOCK_WORDS
    assert mixture.mix_sources(documents([])).count() == 0


def test_mixture_never_broadcasts_documents_or_blocks(documents):
    """However small the tables look: their rows grow with the corpus."""
    plan = mixture.mix_sources(documents(["a b c", "d e"]))._jdf.queryExecution().sparkPlan().toString()
    for keys in (r"doc_id#\w+", r"source_key#\w+, block#\w+", r"source_key#\w+, _bucket#\w+"):
        assert re.search(rf"SortMergeJoin \[{keys}\]", plan), keys


def test_shards_draw_their_sources_at_random(spark, monkeypatch):
    monkeypatch.setattr(mixture, "SLOTS_PER_SHARD", 500)
    sizes = {"sa": (640_000, 960_000.0), "sb": (64_000, 128_000.0), "sc": (1_280_000, 640_000.0), "t": (100, 200.0), "u": (0, 0.0)}
    sources = spark.createDataFrame([(k, *v) for k, v in sizes.items()], "source_key string, source_size bigint, target double")
    rows = mixture.draw_slots(sources, 128).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixture.draw_slots(sources, 128).collect()))
    want = {"sa": 7500, "sb": 1000, "sc": 5000, "t": 2}
    taken = {k: [r["block"] for r in rows if r["source_key"] == k] for k in want}
    assert {k: len(v) for k, v in taken.items()} == want and len(rows) == sum(want.values())
    for key, blocks in taken.items():
        times = np.bincount(blocks, minlength=-(-sizes[key][0] // 128))
        assert times.max() - times.min() <= 1
    shards = [[r for r in rows if r["shard"] == n] for n in range(28)]
    assert all(sorted(r["slot"] for r in some) == list(range(len(some))) for some in shards)
    assert [len(some) for some in shards] == [500] * 27 + [2]
    share = want["sa"] / len(rows)
    spread = np.std([sum(r["source_key"] == "sa" for r in some) for some in shards[:24]])
    assert 0.6 < spread / np.sqrt(500 * share * (1 - share)) < 1.5


def test_near_duplicates_are_grouped(documents):
    base = [prose(i, 200, 100_000) for i in range(12)]
    edited = [b.replace(b.split()[60], "other", 1) for b in base]
    variants = [" ".join(w if k != 7 * v else f"v{v}" for k, w in enumerate(base[0].split())) for v in range(25)]
    texts = [*base, *edited, *variants, base[3], *ODD]
    got = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(documents(texts)).collect()}
    want = {i: i % 12 for i in range(24)} | {i: 0 for i in range(24, 49)} | {49: 3}
    want |= {50 + i: 50 + i for i in range(len(ODD))} | {56: 54}  # "one" twice; texts without words stay alone
    assert got == want
    assert near_duplicates.near_duplicate_groups(documents([])).count() == 0


def test_no_link_is_lost_among_many_texts_of_borderline_similarity(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3_000)  # several blocks
    draw, base = random.Random(5), prose(1, 150, 100_000).split()
    texts = []
    for i in range(60):
        words = list(base)
        for k in draw.sample(range(150), draw.choice([1, 2, 3, 4, 5])):
            words[k] = f"v{i}x{k}"
        texts.append(" ".join(words))
    shingles = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    want = list(range(60))
    for i in range(60):
        for j in range(i):
            if len(shingles[i] & shingles[j]) >= 0.8 * len(shingles[i] | shingles[j]):
                old, new = max(want[i], want[j]), min(want[i], want[j])
                want = [new if g == old else g for g in want]
    got = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(documents(texts)).collect()}
    assert 1 < len(set(want)) < 60 and got == dict(enumerate(want))


def test_texts_with_common_passages_are_not_compared_pair_by_pair(spark):
    common, rows = list(range(1000)), []
    for i in range(60):  # 850 of 1,000 shingles are in all texts; every tenth has a near copy
        own = [10_000 * (i + 1) + k for k in range(150)]
        rows.append((i, i, common[:850] + own))
        if i % 10 == 0:
            rows.append((100 + i, 100 + i, common[:850] + own[:140]))
    texts = spark.createDataFrame(rows, "id bigint, group bigint, shingles array<bigint>")
    want = {(i, 100 + i) for i in range(0, 60, 10)}
    assert {tuple(r) for r in near_duplicates.rare_shingle_pairs(texts).collect()} == want
    assert {tuple(r) for r in near_duplicates.rare_shingle_links(texts).collect()} == want


def test_many_similar_texts_are_joined_by_few_links(spark):
    # Each of 300 texts lacks 20 of 400 shingles that the others have, so all pairs are similar.
    rows = [(i, i, [k for k in range(400) if k % 20 != i % 20] + [1000 * (i + 1)]) for i in range(300)]
    links = near_duplicates.rare_shingle_links(spark.createDataFrame(rows, "id bigint, group bigint, shingles array<bigint>"))
    assert links.count() < 20 * 300
    groups = {r["id"]: r["group"] for r in connected_groups(links).collect()}
    assert groups == dict.fromkeys(range(300), 0)


@pytest.fixture(scope="module")
def scanned(documents):
    """Texts around made-up items, with and without secrets, and what the scan finds in them."""
    texts = secret_examples.labelled_texts(1200, seed=77)
    rows = secrets.scan_secrets(documents([t for t, _ in texts])).collect()
    return [(text, spans, rows[i]["findings"]) for i, (text, spans) in enumerate(texts)]


def test_secrets_without_a_keyword_are_found_and_lookalikes_are_not(scanned):
    hits = lambda spans, found: [any(f["start"] <= a and z <= f["end"] for f in found) for a, z in spans]
    assert np.mean([x for _, spans, found in scanned for x in hits(spans, found)]) > 0.97
    clean = [(text, found) for text, spans, found in scanned if not spans]
    assert np.mean([not found for _, found in clean]) > 0.9
    numbers = [found for text, found in clean if re.search(r"\b([0-9]{16}|([0-9]{4}-){3}[0-9]{4})\b", text)]
    assert len(numbers) > 50 and np.mean([not found for found in numbers]) > 0.97


def test_pattern_findings_stay_and_odd_texts_have_none(documents):
    draw = random.Random(4)
    key = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    # Made-up credentials.
    texts = [f"{prose(i, 3)} token = {key(40)} end" for i in range(20)] + ["use AKIA" + "B2" * 8, 'Password: "abc"', *ODD]
    rows = {r["doc_id"]: r["findings"] for r in secrets.scan_secrets(documents(texts)).collect()}
    assert all([f["kind"] for f in rows[i]] == [0, 2] for i in range(20))
    assert [f["kind"] for f in rows[20]] == [1] and not any(rows[i] for i in range(21, len(texts)))
    assert secrets.scan_secrets(documents([])).count() == 0


def test_time_grows_with_the_length_of_a_text():
    # Made-up assignments, 100,000 in one text.
    text = "\n".join(f"token={i:012}" for i in range(100_000))
    network, found = secrets.CharacterNetwork(), secrets.pattern_findings(text)
    begin = time.perf_counter()
    assert len(found) == 100_000 and secrets.added_findings(text, found, network) == []
    assert time.perf_counter() - begin < 10


def test_a_secret_late_in_a_long_run_is_found(spark, documents):
    draw = random.Random(6)
    # Made-up keys behind made-up paths.
    key = lambda: "".join(draw.choice("ABCDEFGHJKLMNPQRSTUVWXYZ23456789") for _ in range(24))
    path = lambda n: "/".join(f"part{draw.randrange(10)}" for _ in range(n))
    labelled = []
    for i in range(600):
        before, secret, after = path(draw.randrange(1, 15)), key(), path(draw.randrange(1, 15))
        at = 5 + len(before)
        labelled.append((f"see {before}/{secret if i % 2 else 'part7'}/{after} here", [(at, at + 24)] if i % 2 else []))
    texts = [f"see {path(12)}/{key()}/{path(n)} here" for n in (1, 12)] + [f"see {path(n)} here" for n in (12, 30)]
    table = spark.createDataFrame(labelled, "text string, secrets array<struct<start:int,end:int>>")
    rows = {r["doc_id"]: r["findings"] for r in secrets.scan_secrets(documents(texts), table).collect()}
    assert [[(f["start"], f["end"], f["kind"]) for f in rows[i]] for i in range(4)] == [
        [(4, len(texts[0]) - 5, 3)], [(4, len(texts[1]) - 5, 3)], [], []
    ]
    # Without any secret to learn from, only the patterns count.
    assert not any(r["findings"] for r in secrets.scan_secrets(documents(texts), table.where("size(secrets) = 0")).collect())


def test_shards_are_near_equal_in_bytes(documents):
    texts = [prose(i, 10 + i % 90) for i in range(1500)] + [None, ""]
    rows = kd_shards.shard_documents(documents(texts, sources=["ab"[i % 3 == 0] for i in range(1502)]), 6).collect()
    sizes, slots = {}, {}
    for r in rows:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(sizes) == list(range(6)) and max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert kd_shards.shard_documents(documents([]), 6).count() == 0


@pytest.mark.parametrize("hot", [0, 200, 900])
def test_equal_texts_share_a_shard(documents, hot):
    texts = [prose(i % 600 if i % 3 else i, 40) for i in range(1500)] + [prose(7, 40)] * hot + [None, "", None]
    rows = kd_shards.shard_documents(documents(texts, sources=["ab"[i % 3 == 0] for i in range(len(texts))]), 5).collect()
    shards, sizes = {}, dict.fromkeys(range(5), 0)
    for r in rows:
        shards.setdefault(texts[r["doc_id"]] or "", set()).add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert len(rows) == len(texts) and all(len(s) == 1 for s in shards.values())
    alone = max(sizes.values()) if hot == 900 else None  # more than a fifth of all bytes
    others = [n for n in sizes.values() if n != alone]
    assert max(others) < 1.03 * min(others)
    assert alone is None or alone <= 1.01 * sum(len(t or "") + 1 for t in texts if t == texts[1500])


def test_sources_with_a_common_beginning_are_separated(documents):
    sources = [f"crawl-{2023 + i % 2}" for i in range(1000)]
    rows = kd_shards.shard_documents(documents([f"same size {i:04}" for i in range(1000)], sources=sources), 2).collect()
    assert len(rows) == 1000 and sum(r["shard"] == r["doc_id"] % 2 for r in rows) > 980


def test_suffix_array_and_prefixes():
    draw = random.Random(2)
    for _ in range(400):
        s = [draw.randrange(draw.choice([1, 2, 9])) for _ in range(draw.randint(1, 50))]
        order = suffix_array(np.array(s), 1000)
        assert order.tolist() == sorted(range(len(s)), key=lambda i: s[i:])
        shared = common_prefixes(np.array(s), order, 1000)
        for a, b in zip(order, order[1:]):
            assert shared[b] == len(os.path.commonprefix([s[a:], s[b:]]))


def test_prefixes_hold_where_the_order_is_cut_off():
    draw = random.Random(3)
    for _ in range(300):
        unit = [draw.randrange(1, 4) for _ in range(draw.randint(1, 4))]
        s = [c for _ in range(3) for c in [*(unit * 20)[draw.randrange(4) : draw.randint(8, 50)], 0]]
        order = suffix_array(np.array(s), 9)
        shared = common_prefixes(np.array(s), order, 9)
        for a, b in zip(order, order[1:]):
            assert s[a : a + 9] <= s[b : b + 9]
            assert shared[b] == len(os.path.commonprefix([s[a : a + 9], s[b : b + 9]]))


def assert_repeats_removed(documents, texts):
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeats(documents(texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        left = np.frombuffer(data, np.uint8)[~gone].tobytes()
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (len(data), int(gone.sum()), runs)
        assert bytes(got[i]["kept"]) == left


@pytest.mark.parametrize("many", [3, 10_000])
def test_repeated_bytes_are_removed(documents, monkeypatch, many):
    monkeypatch.setattr(repeated_passages, "MANY", many)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 3000)
    passage = prose(1, 60)
    texts = [prose(100 + i, 50) + passage[i:] + prose(200 + i, 20) for i in range(12)]
    texts += [texts[2], passage * 3, "é" * 150, *ODD]
    assert_repeats_removed(documents, texts)
    assert repeated_passages.remove_repeats(documents([])).count() == 0


def test_pieces_of_many_texts_are_handed_on_together():
    class Table:
        select = lambda self, *columns: self
        mapInArrow = lambda self, function, schema: function

    contexts = [[{"start": 0, "strings": 30, "lead": 40}]] * 50
    texts = [f"{i:03} " * 40 for i in range(50)]
    batch = pa.record_batch([pa.array(range(50)), pa.array(texts), pa.array(contexts)], names=["doc_id", "text", "contexts"])
    (found,) = repeated_passages.cut_pieces(Table())([batch])
    for doc_id, start, strings, piece in zip(*(found.column(c).to_pylist() for c in ("doc_id", "start", "strings", "piece"))):
        assert piece.decode() == texts[doc_id][start : start + strings + 99]
    assert sum(found.column("strings").to_pylist()) == 50 * 30


def test_short_texts_that_hold_an_anchor_several_times(documents):
    runs = [("a", 100), ("b", 101), ("cd", 100), ("efg", 130), ("h", 176), ("ij", 177), ("k", 250), (prose(1, 9), 150), (prose(2, 18), 176)]
    texts = [(unit * n)[:n] for unit, n in runs]
    assert_repeats_removed(documents, [*texts, "a" * 100, texts[3], f"{texts[2]} and {texts[7]}"])


def test_repeats_of_an_opening_line_are_found_across_full_shards(documents, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 3000)
    roller = repeated_passages.Roller()

    def first_hash(line):
        sums = roller.sums(np.frombuffer(line.encode(), np.uint8))
        return roller.stretch(sums, np.array([0]), np.array([repeated_passages.ANCHOR]))[0]

    # The line's start is the anchor of every text, whose context is then exactly 100 bytes long.
    opening = min((f"{i:05} is how this line opens" for i in range(20_000)), key=first_hash)
    texts = [f"{opening} {prose(i, 60, 100_000)}"[:100] for i in range(80)]
    assert_repeats_removed(documents, [*texts, f"before it {texts[5]} {prose(90, 30)}", f"and {texts[70]}"])


def test_benchmark_passages_with_edits(spark, documents):
    items = [prose(i, 40) for i in range(5)] + [None, "short", prose(1, 40)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    edited = items[0][:30] + "?" + items[0][31:60] + items[0][62:]
    texts = [prose(50, 80) + " " + edited.upper(), items[1].replace(" ", "\n"), prose(51, 500), items[2][:60], *ODD]
    rows = decontaminate.benchmark_passages(documents(texts), table).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == {(0, 0), (1, 1), (1, 7)}
    assert decontaminate.benchmark_passages(documents(texts), table.limit(0)).count() == 0
    assert decontaminate.benchmark_passages(documents([]), table).count() == 0


def test_short_benchmark_items_match_whole_between_word_bounds(spark, documents, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 60)
    items = ["Who was Ada?", "who was ada?", "42", "x", " ", "...", None, "über uns", "a line of 23 characters", prose(3, 30)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    texts = ["so WHO\nwas Ada? asked", "who was Adam?", "142 or 42nd", "it is 42.", "42", "Über uns", "drüber uns", "x-ray", *items, *ODD]

    def plainly(text, item):
        item, text = (" ".join(re.split(r"[\x00-\x20]", x.lower())) for x in (item.strip(), text))
        return any(c.isalnum() for c in item) and re.search(rf"(?<![^\W_]){re.escape(item)}(?![^\W_])" if item[-1].isalnum() else re.escape(item), text)

    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_passages(documents(texts), table).collect()}
    want = {(d, i) for d, t in enumerate(texts) for i, x in enumerate(items) if t and x and i < 9 and plainly(t, x)}
    assert got == want | {(17, 9)} and {(0, 0), (0, 1), (3, 2), (4, 2), (5, 7), (7, 3)} <= got


def test_pipeline_stages_keep_documents_without_an_id(spark, tmp_path):
    item = prose(70, 40, 60)
    spark.createDataFrame([(0, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [prose(i, 300, 60) for i in range(12)]
    rows = [(i if i < 6 else None, t, "en", "a") for i, t in enumerate(texts)]
    rows += [(None, "too short", "en", "a"), (None, texts[7], "en", "a"), (None, f"{prose(71, 200, 60)} {item}", "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
    assert sorted((r["text"], r["doc_id"]) for r in docs.collect()) == sorted((t, i if i < 6 else None) for i, t in enumerate(texts))
    assert {r["doc_id"] for r in corpus_pipeline.mix_by_weight(spark, docs, str(tmp_path)).collect()} >= {None}
