"""Byte-pair encoding and decoding of whole texts with a public tokenizer file.

The token ids equal those of the ``tokenizers`` library for the same file.
Texts are cut at spaces and line ends, where these vocabularies never merge, and
the ids of repeated words are remembered, so most words cost one look-up.

A piece without spaces that is longer than ``LEAF`` characters is encoded by
tree concatenation: its halves are encoded in parallel, and around each join a
growing window is encoded anew until it agrees with both sides.  Where they
never agree, the window becomes the whole piece, which is exact as well.

Null texts count as empty and have no ids.  The tokenizer file must drop white
space and use byte-pair merges; other files are refused.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: The library's switch for threads, which only pay for long pieces: Spark runs a task on every core.
THREADS = "TOKENIZERS_PARALLELISM"
#: Longest piece without spaces, in characters, that is encoded in one go.
LEAF = 4096
#: Consecutive tokens that must agree on each side of a join.
AGREE = 4
#: Remembered words per worker process, and the longest word that is remembered.
REMEMBERED, LONGEST = 600_000, 64
#: Words of Latin-1 characters without apostrophes or "<" fall apart where letters begin or end.
SIMPLE = re.compile(r"[\x21-\x26\x28-\x3b\x3d-\x7e\u00c0-\u00ff]+")
RUNS = re.compile(r"[a-z\u00df-\u00f6\u00f8-\u00ff]+|[^a-z\u00df-\u00f6\u00f8-\u00ff]+")
#: Marks between a letter and a space are tokens of their own, unless an apostrophe is among them.
MARKS = r"([a-z])([!-&(-/:;=?*|]+)( |$)"
#: Rows per output batch.
ROWS = 1024

#: A token with the characters it covers: (id, start, end).
Token = tuple[int, int, int]


def tokenizer_json(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _agreeing(one: list[Token], two: list[Token], last: bool) -> tuple[int, int] | None:
    """Where AGREE consecutive tokens of ``one`` also stand in ``two``: the last such place or the first."""
    at = {t: i for i, t in enumerate(two)}
    places = range(len(one) - AGREE, -1, -1) if last else range(len(one) - AGREE + 1)
    for i in places:
        j = at.get(one[i])
        if j is not None and one[i : i + AGREE] == two[j : j + AGREE]:
            return i, j
    return None


class Encoder:
    """Encodes and decodes texts with the tokenizer file's content."""

    def __init__(self, spec: str, leaf: int = LEAF) -> None:
        parsed = json.loads(spec)
        if parsed["model"]["type"] != "BPE" or '"\\\\s+"' not in json.dumps(parsed["normalizer"]):
            raise ValueError("The tokenizer must use byte-pair merges and drop white space.")
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.leaf = leaf
        os.environ[THREADS] = "false"
        self.known: dict[str, bytes] = {"": b""}

    def _tokens(self, texts: list[str]) -> list[list[Token]]:
        os.environ[THREADS] = "true"
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        os.environ[THREADS] = "false"
        return [[(i, a, b) for i, (a, b) in zip(e.ids, e.offsets, strict=True)] for e in found]

    def _joined(self, text: str, cut: int, left: list[Token], right: list[Token]) -> list[Token]:
        """The tokens of ``text``, given those of its parts before and after ``cut``."""
        reach = 8 * AGREE
        while reach < max(len(left), len(right)):
            start = left[-reach][1] if reach < len(left) else 0
            end = right[reach - 1][2] if reach < len(right) else len(text)
            window = [(i, a + start, b + start) for i, a, b in self._tokens([text[start:end]])[0]]
            before = _agreeing(left, window, last=True)
            after = _agreeing(right, window, last=False)
            if before and after and before[1] < after[1]:
                return left[: before[0]] + window[before[1] : after[1]] + right[after[0] :]
            reach *= 2
        return self._tokens([text])[0]

    def encode_unsplit(self, text: str) -> list[int]:
        """The ids of a long text without spaces, by tree concatenation."""
        cuts = [0, len(text)]
        while max(b - a for a, b in zip(cuts, cuts[1:], strict=False)) > self.leaf:
            cuts = sorted({*cuts, *((a + b) // 2 for a, b in zip(cuts, cuts[1:], strict=False))})
        parts = self._tokens([text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)])
        spans = [(a, b, t) for a, b, t in zip(cuts, cuts[1:], parts, strict=False)]
        while len(spans) > 1:
            merged = []
            for (a, mid, left), (_, b, right) in zip(spans[::2], spans[1::2], strict=False):
                moved = [(i, x + mid - a, y + mid - a) for i, x, y in right]
                merged.append((a, b, self._joined(text[a:b], mid - a, left, moved)))
            spans = merged + spans[len(merged) * 2 :]
        return [i for i, _, _ in spans[0][2]]

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word as bytes; words and their runs of letters are remembered unless they are long."""
        if len(self.known) + len(words) > REMEMBERED:
            self.known = {"": b""}
        known = self.known
        ids = list(map(known.get, words))
        runs = {w: RUNS.findall(w.lower()) if SIMPLE.fullmatch(w) else [w] for w, i in zip(words, ids, strict=True) if i is None}
        if runs:
            new = list({r for parts in runs.values() for r in parts if r not in known})
            short = [r for r in new if len(r) <= self.leaf]
            found = self.tokenizer.encode_batch_fast(short, add_special_tokens=False)
            known.update((r, array("i", e.ids).tobytes()) for r, e in zip(short, found, strict=True))
            known.update((r, array("i", self.encode_unsplit(r)).tobytes()) for r in new if len(r) > self.leaf)
            known.update([(w, b"".join([known[r] for r in parts])) for w, parts in runs.items()])
            ids = [known[w] if i is None else i for w, i in zip(words, ids, strict=True)]
            for word in {*runs, *new}:
                if len(word) > LONGEST:
                    del known[word]
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array of 32-bit integers, and where each text's ids begin (and the last ends)."""
        spaced = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        lower = pc.if_else(pc.match_substring(spaced, "<"), spaced, pc.ascii_lower(spaced))
        words = pc.split_pattern(pc.replace_substring_regex(lower, MARKS, r"\1 \2\3"), " ")
        coded = words.flatten().dictionary_encode()
        lists = self._ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, lists), np.int64, len(lists)) // 4
        flat = np.frombuffer(b"".join(lists), np.int32)
        which = coded.indices.to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        shift = (np.cumsum(sizes) - sizes)[which] - ends[:-1]
        ids = flat[np.repeat(shift, sizes[which]) + np.arange(ends[-1])]
        offsets = words.offsets.to_numpy()
        return ids, ends[offsets - offsets[0]]

    def decode(self, ids: np.ndarray) -> str:
        """The text that the library gives for the ids, special tokens included."""
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


_encoders: dict[str, Encoder] = {}


def shared_encoder(spec: str) -> Encoder:
    """The worker process's encoder for a tokenizer file, which keeps its remembered words between tasks."""
    if spec not in _encoders:
        _encoders.clear()
        _encoders[spec] = Encoder(spec)
    return _encoders[spec]


def encode_texts(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, ids (array of int), decoded (the text those ids stand for)."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(spec)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(sent.value)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                ids, ends = encoder.encode(batch.column("text"))
                texts = [encoder.decode(ids[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
                        pa.array(texts, pa.string()),
                    ],
                    ["doc_id", "ids", "decoded"],
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"doc_id {kind}, ids array<int>, decoded string")
