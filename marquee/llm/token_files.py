"""Documents as token ids in Arrow files of equal-length sequences.

All documents' ids, each followed by an end id, form one long stream in
ascending document order.  The stream is cut into sequences of one length and
written as Arrow IPC files whose ``tokens`` and ``mask`` columns are fixed-size
lists: sequence ``i`` lies at a computable place, so a trainer maps the file into
memory and reads any sequence without parsing or copying.  The mask is false
on the padding that fills a file's last sequence.  ``doc_ids`` and ``doc_starts``
name the documents that begin in a sequence.

A manifest, written last, lists the files of one finished write with the
number of ids before each.  Files left by lost tasks are not in it and are
never read.

Defined results: a null text is empty and gives only the end id; rows that
share a document id are kept, ordered by text; a null document id sorts
first; other columns are ignored; an empty table gives an empty manifest.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.storage import step_settings

# A piece in lower case: a word of Latin letters and the punctuation it may be followed by without changing how it is split, or anything else.
PIECE = re.compile(r"""^(?:([a-z\u00df-\u00f6\u00f8-\u024f]+)([!#$%&()*+,\-./:;=?@[\]^_`{|}~"]*)|.*)$""", re.MULTILINE)
# A worker remembers up to about twice so many encoded pieces of text, some 150 bytes each.
CACHE_PIECES = 300_000
BATCH_SEQUENCES = 256
MANIFEST = "_manifest.json"


class PieceEncoder:
    """Token ids of whole texts, encoding a word again only after many others.

    Fits tokenizers that drop white space and never join characters across it, that
    take a run of letters as one word and put texts in lower case, as
    :func:`encodes_by_word` checks.  Ids come as little-endian bytes of ``dtype``.
    """

    def __init__(self, tokenizer_json: str, dtype: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole, self.dtype = Tokenizer.from_str(tokenizer_json), dtype
        # Words in lower case go to the tokenizer's model alone, since its rules would leave them as they are but for
        # spelling letters as the vocabulary does, a character per byte.
        self.model, spelling = self.whole.model, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: spelling.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x250)}
        self.forget()

    def forget(self) -> None:
        """Free the memory of all remembered pieces."""
        self.known: dict[str, bytes] = {"": b""}
        self.earlier: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        pieces = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        coded = pc.dictionary_encode(pieces.flatten())
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn_pieces(distinct)
        # The ids of all pieces in turn lie side by side, so a text's are one stretch.
        found = pa.array([self.known[p] for p in distinct], pa.large_binary()).take(coded.indices)
        _, places, raw = found.buffers()
        cuts = np.frombuffer(places, np.int64)[pieces.offsets.to_numpy()].tolist() if len(found) else []
        raw = memoryview(raw or b"")
        return [bytes(raw[a:z]) for a, z in zip(cuts, cuts[1:])]

    def _learn_pieces(self, pieces: list[str]) -> None:
        """Have all ``pieces`` among those remembered."""
        if len(self.known) > CACHE_PIECES:
            # Pieces that come up again are carried on from the earlier half; the others go with it.
            self.known, self.earlier = {"": b""}, self.known
        new = self._unknown(pieces)
        parts = PIECE.findall("\n".join(new).lower()) if new else []
        self._learn_words(self._unknown({word for word, _ in parts}))
        self._learn(self._unknown({rest for _, rest in parts}.union(p for p, (word, _) in zip(new, parts) if not word)))
        known = self.known
        known.update((piece, known[word] + known[rest]) for piece, (word, rest) in zip(new, parts) if word)

    def _unknown(self, pieces: Iterable[str]) -> list[str]:
        """Those of the distinct ``pieces`` that are not remembered."""
        known, earlier = self.known, self.earlier
        new = [p for p in pieces if p not in known]
        if earlier:
            known.update((p, earlier[p]) for p in new if p in earlier)
            new = [p for p in new if p not in known]
        return new

    def _learn_words(self, words: list[str]) -> None:
        """Encode ``words`` of Latin letters in lower case."""
        tokens, letters = self.model.tokenize, self.letters
        code = "H" if self.dtype == "<u2" else "I"
        for word in words:
            ids = [t.id for t in tokens(word if word.isascii() else word.translate(letters))]
            self.known[word] = struct.pack(f"<{len(ids)}{code}", *ids)

    def _learn(self, pieces: list[str]) -> None:
        for i in range(0, len(pieces), 10_000):
            some = pieces[i : i + 10_000]
            for piece, got in zip(some, self.whole.encode_batch_fast(some, add_special_tokens=False)):
                self.known[piece] = np.array(got.ids, self.dtype).tobytes()


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, dtype: str) -> PieceEncoder:
    """One encoder per worker process, so that the vocabulary is read once."""
    return PieceEncoder(tokenizer_json, dtype)


def encodes_by_word(tokenizer_json: str) -> bool:
    """Whether the tokenizer's own rules are those :class:`PieceEncoder` relies on."""
    rules = json.loads(tokenizer_json)
    splits = (rules.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    forms = [n["type"] for n in (rules.get("normalizer") or {}).get("normalizers") or []]
    return (
        forms == ["NFC", "Replace", "Lowercase"]
        and len(splits) == 2
        and splits[0].get("type") == "Split"
        and splits[0].get("behavior") == "Removed"
        and splits[0].get("invert") is True
        and "[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+" in splits[0]["pattern"].get("Regex", "")
        and splits[1].get("type") == "ByteLevel"
        and not splits[1].get("use_regex")
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] or t["content"].isalpha() for t in rules["added_tokens"])
    )


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> tuple[DataFrame, str]:
    """``doc_id``, ``n_tokens`` and ``ids`` of every whole text, the end id included, and the ids' type.

    The tokenizer file is read where the job starts and sent to the workers
    (a few megabytes, whatever the corpus).  Ids take two bytes if the
    vocabulary allows it, else four.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        rules = f.read()
    from tokenizers import Tokenizer

    dtype = id_type(Tokenizer.from_str(rules).get_vocab_size(), end_id)
    shared, by_piece = docs.sparkSession.sparkContext.broadcast(rules), encodes_by_word(rules)
    width, end = np.dtype(dtype).itemsize, np.array([end_id], dtype).tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole_text = None if by_piece else Tokenizer.from_str(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                texts = [t or "" for t in batch.column("text").to_pylist()]
                if by_piece:
                    ids = [x + end for x in _encoder(shared.value, dtype).ids(texts)]
                else:
                    got = whole_text.encode_batch_fast(texts, add_special_tokens=False)
                    ids = [np.array(x.ids, dtype).tobytes() + end for x in got]
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id"),
                        "n_tokens": pa.array([len(x) // width for x in ids], pa.int64()),
                        "ids": pa.array(ids, pa.binary()),
                    }
                )
        if by_piece:
            # The worker goes on to other jobs, which need the memory.
            _encoder(shared.value, dtype).forget()

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id bigint, n_tokens bigint, ids binary"), dtype


def id_type(vocab_size: int, end_id: int) -> str:
    return "<u2" if max(vocab_size, end_id + 1) <= 1 << 16 else "<u4"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, length: int = 2048
) -> list[dict]:
    """Encode ``docs`` and write them below ``folder``; returns the manifest's files.

    ``folder`` is a new path in shared storage that pyarrow can open.  Texts are
    ordered first and encoded while they are written.  There are at most as
    many files as ``spark.sql.shuffle.partitions``; one entry per file is all that reaches
    the driver.
    """
    n_files = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(n_files, "doc_id").sortWithinPartitions("doc_id", "text")
    encoded, dtype = encode_documents(ordered, tokenizer_path, end_id)
    fs, root = pafs.FileSystem.from_uri(folder)
    fs.create_dir(root, recursive=True)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            if batch.num_rows and writer is None:
                writer = _SequenceWriter(folder, length, dtype)
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                writer.add(doc_id, np.frombuffer(ids.as_buffer(), dtype))
        if writer:
            name, first, n = writer.close()
            yield pa.record_batch({"file": [name], "first": pa.array([first], pa.int64()), "n_tokens": [n]})

    done = encoded.mapInArrow(write, "file string, first bigint, n_tokens bigint")
    with step_settings(docs.sparkSession):
        rows = done.collect()
    files, start = [], 0
    for row in sorted(rows, key=lambda r: (r["first"] is not None, r["first"])):
        files.append({"file": row["file"], "start": start, "n_tokens": row["n_tokens"]})
        start += row["n_tokens"]
    with fs.open_output_stream(f"{root}/{MANIFEST}") as out:
        out.write(json.dumps({"length": length, "dtype": dtype, "files": files}).encode())
    return files


class _SequenceWriter:
    """Cuts a stream of documents into sequences and writes them batch by batch."""

    def __init__(self, folder: str, length: int, dtype: str):
        self.length, self.dtype, self.name = length, dtype, f"tokens-{uuid.uuid4().hex}.arrow"
        ids = pa.from_numpy_dtype(np.dtype(dtype))
        self.schema = pa.schema(
            [
                ("tokens", pa.list_(ids, length)),
                ("mask", pa.list_(pa.bool_(), length)),
                ("doc_ids", pa.list_(pa.int64())),
                ("doc_starts", pa.list_(pa.int32())),
            ]
        )
        fs, root = pafs.FileSystem.from_uri(folder)
        self.sink = fs.open_output_stream(f"{root}/{self.name}")
        self.out = pa.ipc.new_file(self.sink, self.schema)
        self.parts, self.held, self.docs, self.total, self.first = [], 0, [], 0, None

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        if not self.total:
            self.first = doc_id
        self.docs.append((doc_id, self.held))
        self.parts.append(ids)
        self.held += len(ids)
        self.total += len(ids)
        if self.held >= BATCH_SEQUENCES * self.length:
            self._write(self.held // self.length)

    def _write(self, n: int) -> None:
        """The first ``n`` sequences of what is held, padded if it holds less."""
        flat, size = np.concatenate(self.parts), n * self.length
        now, rest = flat[:size], flat[size:]
        tokens, mask = np.zeros(size, self.dtype), np.zeros(size, bool)
        tokens[: len(now)], mask[: len(now)] = now, True
        begun = [d for d in self.docs if d[1] < size]
        at = np.array([p for _, p in begun], np.int64)
        ends = np.searchsorted(at, np.arange(n + 1) * self.length).astype(np.int32)
        lists = [pa.array([d for d, _ in begun], pa.int64()), pa.array((at % self.length).astype(np.int32))]
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(tokens), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
            *(pa.ListArray.from_arrays(pa.array(ends), x) for x in lists),
        ]
        self.out.write_batch(pa.record_batch(columns, schema=self.schema))
        self.docs = [(d, p - size) for d, p in self.docs[len(begun) :]]
        self.parts, self.held = [rest], len(rest)

    def close(self) -> tuple[str, int | None, int]:
        if self.held:
            self._write(-(-self.held // self.length))
        self.out.close()
        self.sink.close()
        return self.name, self.first, self.total


def open_sequences(uri: str) -> pa.ipc.RecordBatchFileReader:
    """Random access to one token file; a local file is mapped, not read."""
    fs, path = pafs.FileSystem.from_uri(uri)
    local = isinstance(fs, pafs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(path) if local else fs.open_input_file(path))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as found in the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is over
    the ids as little-endian unsigned 32-bit integers.  One task reads one
    file, sequence batch by sequence batch.
    """
    fs, root = pafs.FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{root}/{MANIFEST}") as f:
        files = json.loads(f.read())["files"]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                yield from _documents(f"{folder}/{name}", start)

    listed = spark.createDataFrame([(f["file"], f["start"]) for f in files], "file string, start bigint")
    return listed.repartition(max(1, len(files))).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def _documents(uri: str, start: int) -> Iterator[pa.RecordBatch]:
    reader, current = open_sequences(uri), None
    for b in range(reader.num_record_batches):
        batch, done = reader.get_batch(b), []
        tokens = batch.column("tokens").flatten().to_numpy()
        tokens = tokens[: batch.column("mask").flatten().true_count].astype("<u4")
        length, starts = batch.schema.field("tokens").type.list_size, batch.column("doc_starts")
        rows = np.repeat(np.arange(batch.num_rows), starts.value_lengths().to_numpy())
        cuts = [*(starts.flatten().to_numpy() + rows * length).tolist(), len(tokens)]
        if current:
            current = _extended(current, tokens[: cuts[0]])
        for doc_id, a, z in zip(batch.column("doc_ids").flatten().to_pylist(), cuts, cuts[1:]):
            if current:
                done.append(current)
                start = current[1] + current[2]
            current = _extended((doc_id, start, 0, 0), tokens[a:z])
        if b == reader.num_record_batches - 1 and current:
            done.append(current)
        if done:
            names = ("doc_id", "start", "n_tokens", "ids_crc32")
            yield pa.record_batch({n: pa.array(c, pa.int64()) for n, c in zip(names, zip(*done))})


def _extended(doc: tuple, ids: np.ndarray) -> tuple:
    doc_id, start, n, crc = doc
    return doc_id, start, n + len(ids), zlib.crc32(ids.tobytes(), crc)
