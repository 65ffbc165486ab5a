"""Quality rules: documents whose character or word mix is unlike their language.

Two histograms of each document are compared with those of its language by
Jensen-Shannon distance (0: same distribution, 1: nothing in common): character
classes (lower and upper case, digits, blanks, punctuation, symbols) and the
language's most common words.  Shouted text, tables, markup residue and
word lists stand far off; prose of any topic does not.  Short documents give
noisy histograms, so each comparison has a minimum length and the allowed
distance is wider the fewer words there are.

References come from the documents themselves, over all of them: each
language's reference is the pooled counts of its rows, however few they are.  A text
without a language (null or empty) is compared with the reference nearest to it by words;
if no row has a language, all rows are taken as one.

Besides the comparison, plain counts reject documents of under 50 words and
those where over half the words lie in repeated three-word windows.

Defined results: a null or empty text has no words and is rejected; each row
is judged alone, so repeated rows get equal verdicts; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.dart_minhash import WordHasher, chunks, mixed
from marquee.llm.storage import stored

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
# Languages with this share of all words are joined by broadcast, since their rows would fill single tasks.
LARGE_LANGUAGE_SHARE = 0.001
# References that texts without a language are compared with at a time.
BLOCK_LANGUAGES = 5_000
COMMON_WORDS = 100
# Characters and words a document needs before its histogram is compared.
MIN_CHARS, MIN_HISTOGRAM_WORDS = 200, 50
# Allowed distance of a long text, and what sampling adds for n words (times 1 / sqrt(n)).
MAX_CHAR_DISTANCE, CHAR_NOISE = 0.12, 1.2
MAX_WORD_DISTANCE, WORD_NOISE, LEAST_WORD_LIMIT = 0.12, 3.2, 0.35
SYMBOLS = "#*$%&|<>"

# Classes: lower case, upper case, digit, blank, sentence punctuation, symbol, other letter.
N_CLASSES = 7
_TABLE_SIZE = 0x3000


def _class_table() -> np.ndarray:
    chars = [chr(c) for c in range(_TABLE_SIZE)]
    kind = lambda c: (
        0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 if c.isspace()
        else 4 if c in ".,;:!?'\"()-" else 6 if c.isalpha() else 5
    )
    return np.array([kind(c) for c in chars] + [6], np.uint8)


def char_histogram(text: str, table: np.ndarray) -> np.ndarray:
    """Characters per class."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.bincount(table[np.minimum(codes, _TABLE_SIZE)], minlength=N_CLASSES)


def js_distance(counts: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance (square root of the divergence in bits) of two histograms."""
    p, q = counts / max(counts.sum(), 1), reference / max(reference.sum(), 1)
    m = (p + q) / 2
    kl = lambda a: float(np.sum(a[a > 0] * np.log2(a[a > 0] / m[a > 0])))
    return max(0.0, (kl(p) + kl(q)) / 2) ** 0.5


def repeated_words(words: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text, its words lying in a three-word window that occurs twice or more in it.

    ``words`` are 64-bit hashes and ``text`` the number of each word's text, ascending.
    """
    covered = np.zeros(len(words), bool)
    at = np.flatnonzero(text[2:] == text[:-2])
    windows = mixed(text[at].astype(np.uint64) + np.uint64(1))
    for k in range(3):
        windows = mixed(windows * np.uint64(31) + words[at + k])
    order = np.argsort(windows)
    alike = windows[order[1:]] == windows[order[:-1]]
    again = at[order[np.append(alike, False) | np.append(False, alike)[: len(order)]]] if len(at) else at
    for k in range(3):
        covered[again + k] = True
    return np.bincount(text[covered], minlength=n_texts)


def labelled_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, text``, with an empty ``lang`` for null."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint"), lang.alias("lang"), F.col("text").cast("string"))


def language_references(texts: DataFrame) -> DataFrame:
    """Per language with any words ``lang, size, chars, common, counts``.

    ``size`` is its number of words, ``chars`` its character histogram, ``common`` the hashes of its
    common words (ascending) and ``counts`` how often each occurs, and last how many others do.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, chars, words = _class_table(), {}, {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                if text:
                    chars[lang] = chars.get(lang, 0) + char_histogram(text, table)
                    words.setdefault(lang, Counter()).update(text.encode("utf-8", "replace").split())
            if sum(map(len, words.values())) > 500_000:
                yield _counts(chars, words)
                chars, words = {}, {}
        yield _counts(chars, words)

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            common, counts = [], []
            for size, top in zip(batch.column("size").to_pylist(), batch.column("top").to_pylist()):
                hashes = hasher.words([b" ".join(w["word"] for w in top)])[0]
                order, n = np.argsort(hashes), np.array([w["n"] for w in top])
                common.append(hashes[order].view(np.int64))
                counts.append(np.append(n[order], size - n.sum()))
            lists = [pa.array(c, pa.list_(pa.int64())) for c in (common, counts)]
            columns = [*(batch.column(c) for c in ("lang", "size", "chars")), *lists]
            yield pa.record_batch(columns, names=["lang", "size", "chars", "common", "counts"])

    counts = texts.select("lang", "text").mapInArrow(count, "lang string, word binary, class int, n bigint")
    counts = stored(counts.groupBy("lang", "word", "class").agg(F.sum("n").alias("n")), "language-counts")
    words = counts.where("word is not null")
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = words.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= COMMON_WORDS)
    top = top.groupBy("lang").agg(F.collect_list(F.struct("word", "n")).alias("top"))
    chars = F.array_sort(F.collect_list(F.struct("class", "n")))["n"].alias("chars")
    found = words.groupBy("lang").agg(F.sum("n").alias("size")).join(top, "lang")
    found = found.join(counts.where("word is null").groupBy("lang").agg(chars), "lang").select("lang", "size", "chars", "top")
    kinds = "lang string, size bigint, chars array<bigint>, common array<bigint>, counts array<bigint>"
    return stored(found.mapInArrow(hashed, kinds), "language-references")


class NearestLanguage:
    """Finds the language whose common words are distributed most like a text's."""

    def __init__(self, references: pa.Table):
        references = references.sort_by("lang")
        self.names = references.column("lang").to_pylist()
        common, counts = references.column("common").to_pylist(), references.column("counts").to_pylist()
        shares = [np.array(c) / sum(c) for c in counts]
        hashes = np.concatenate([np.array(c, np.int64) for c in common]).view(np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.lang = np.repeat(np.arange(len(common)), [len(c) for c in common])[order]
        self.share = np.concatenate([s[:-1] for s in shares])[order]
        self.others = np.array([s[-1] for s in shares])

    def find(self, words: np.ndarray) -> tuple[str, float]:
        """The language and its Jensen-Shannon divergence from the text with these word hashes."""
        kinds, n = np.unique(words, return_counts=True)
        first = np.searchsorted(self.hashes, kinds, "left")
        hits = np.searchsorted(self.hashes, kinds, "right") - first
        entry = np.repeat(first - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
        p, q, lang = np.repeat(n / max(len(words), 1), hits), self.share[entry], self.lang[entry]
        total = lambda values: np.bincount(lang, values, len(self.names))
        # Common words that the text lacks add half their share each.
        absent = 1 - self.others - total(q)
        apart = total(_divergence(p, q)) + _divergence(1 - total(p), self.others) + absent / 2
        best = int(apart.argmin())
        return self.names[best], float(apart[best])


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What single values of two distributions add to their Jensen-Shannon divergence."""
    p, q = np.maximum(p, 1e-300), np.maximum(q, 1e-300)
    return (p * np.log2(2 * p / (p + q)) + q * np.log2(2 * q / (p + q))) / 2


def with_nearest_language(texts: DataFrame, references: DataFrame) -> DataFrame:
    """``texts`` with the language of the nearest of all ``references`` as ``lang``."""
    rows = texts.withColumn("apart", F.lit(2.0))
    blocks = -(-references.count() // BLOCK_LANGUAGES)
    for block in range(blocks):
        some = references.where(F.pmod(F.xxhash64("lang"), F.lit(blocks)) == block).select("lang", "common", "counts").toArrow()
        if some.num_rows:
            rows = stored(_nearer(rows, NearestLanguage(some)), "nearest-languages")
    return rows.drop("apart")


def _nearer(rows: DataFrame, languages: NearestLanguage) -> DataFrame:
    """``rows`` with ``lang`` and ``apart`` replaced where one of the ``languages`` is nearer."""
    shared = rows.sparkSession.sparkContext.broadcast(languages)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            best = list(zip(batch.column("lang").to_pylist(), batch.column("apart").to_pylist()))
            raw = [(t or "").encode("utf-8", "replace") for t in batch.column("text").to_pylist()]
            for a, z in chunks(raw):
                words, text = hasher.words(raw[a:z])
                ends = np.searchsorted(text, np.arange(z - a + 1)).tolist()
                for i in range(z - a):
                    found = shared.value.find(words[ends[i] : ends[i + 1]])
                    best[a + i] = min(best[a + i], found, key=lambda b: b[1])
            lang, apart = pa.array([b[0] for b in best], pa.string()), pa.array([b[1] for b in best], pa.float64())
            yield pa.record_batch([batch.column("doc_id"), lang, batch.column("text"), apart], names=["doc_id", "lang", "text", "apart"])

    return rows.mapInArrow(compare, "doc_id bigint, lang string, text string, apart double")


def with_references(texts: DataFrame) -> DataFrame:
    """``doc_id, text, chars, common, counts``: every text with the reference it is compared with, if any."""
    references = language_references(texts)
    named = references.where("lang != ''")
    total, n_named, n = references.agg(F.sum("size"), F.count_if(F.col("lang") != ""), F.count(F.lit(1))).first()
    if 0 < n_named < n:
        texts = texts.where("lang != ''").union(with_nearest_language(texts.where("lang = ''"), named))
    large = references.where(F.col("size") >= LARGE_LANGUAGE_SHARE * (total or 0))
    names = [r["lang"] for r in large.select("lang").collect()]
    if len(names) == n:
        found = texts.join(F.broadcast(large), "lang", "left")
    else:
        is_large = F.col("lang").isin(names)
        found = texts.where(is_large).join(F.broadcast(large), "lang").union(texts.where(~is_large).join(references, "lang", "left"))
    return found.select("doc_id", "text", "chars", "common", "counts")


def _counts(chars: dict, words: dict) -> pa.RecordBatch:
    rows = [(lang, None, k, int(n)) for lang, h in chars.items() for k, n in enumerate(h)]
    rows += [(lang, w, None, n) for lang, c in words.items() for w, n in c.items()]
    kinds = (pa.string(), pa.binary(), pa.int32(), pa.int64())
    columns = zip(*rows) if rows else ((), (), (), ())
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "word", "class", "n"])


VERDICT = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, char_distance double, word_distance double, kept boolean"
)


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, lang, text``) with its counts, distances and verdict.

    A distance is null where the document is too short for it.  ``kept`` is
    false if the plain counts fail or a distance is above its limit.
    """

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, hasher = _class_table(), WordHasher()
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), [t or "" for t in batch.column("text").to_pylist()]
            chars, common, counts = (_lists(batch.column(c)) for c in ("chars", "common", "counts"))
            raw, rows = [t.encode("utf-8", "replace") for t in texts], []
            for a, z in chunks(raw):
                words, text = hasher.words(raw[a:z])
                repeats = repeated_words(words, text, z - a).tolist()
                ends = np.searchsorted(text, np.arange(z - a + 1)).tolist()
                for i in range(z - a):
                    k = a + i
                    reference = (chars[k], common[k].view(np.uint64), counts[k]) if len(common[k]) else None
                    judged = _judged(texts[k], words[ends[i] : ends[i + 1]], repeats[i], reference, table)
                    rows.append((ids[k], *judged))
            if rows:
                kinds = [pa.int64()] * 6 + [pa.bool_(), pa.float64(), pa.float64(), pa.bool_()]
                names = [c.split()[0] for c in VERDICT.split(", ")]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return with_references(labelled_texts(docs)).mapInArrow(judge, VERDICT)


def _lists(column: pa.ListArray) -> list[np.ndarray]:
    """The column's lists of numbers, with an empty one for null."""
    values, sizes = column.flatten().to_numpy(), pa.compute.fill_null(pa.compute.list_value_length(column), 0).to_numpy()
    return np.split(values, np.cumsum(sizes)[:-1]) if len(sizes) else []


def _judged(text: str, words: np.ndarray, repeats: int, reference: tuple | None, table: np.ndarray) -> tuple:
    """Counts, distances and verdict of one text, given the hashes of its words."""
    n, word_chars = len(words), len(text) - sum(map(text.count, " \t\n\v\f\r"))
    symbols = sum(map(text.count, SYMBOLS))
    lines = Counter(text.split("\n")).items()
    dup_lines = sum(k - 1 for line, k in lines if k > 1 and line.strip(" \t\n\v\f\r"))
    failed = n < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * n
    char_distance = word_distance = None
    if reference and len(text) >= MIN_CHARS:
        char_distance = js_distance(char_histogram(text, table), reference[0])
    if reference and n >= MIN_HISTOGRAM_WORDS:
        word_distance = js_distance(common_counts(words, reference[1]), reference[2])
    char_limit, word_limit = allowed_distances(n)
    kept = not failed and (char_distance or 0) <= char_limit and (word_distance or 0) <= word_limit
    return n, word_chars, symbols, dup_lines, repeats, failed, char_distance, word_distance, kept


def common_counts(words: np.ndarray, common: np.ndarray) -> np.ndarray:
    """How often each of the ``common`` hashes (ascending) occurs in ``words``, and last how many others do."""
    at = np.minimum(np.searchsorted(common, words), len(common) - 1)
    return np.bincount(np.where(common[at] == words, at, len(common)), minlength=len(common) + 1).astype(float)


def allowed_distances(n_words: int) -> tuple[float, float]:
    """Character and word limits: those of long texts, widened by the noise of few words."""
    root = max(n_words, 1) ** 0.5
    return MAX_CHAR_DISTANCE + CHAR_NOISE / root, max(LEAST_WORD_LIMIT, MAX_WORD_DISTANCE + WORD_NOISE / root)
