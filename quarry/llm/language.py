"""Language identification with character models of each language.

Every language has an interpolated Kneser-Ney model of ``ORDER`` characters.
The grams of all languages lie in one sorted array of 64-bit keys per order,
beside their log-probabilities in every language, so one binary search serves
all languages.  A text gets the language with the lowest cross-entropy per
character.  It is rejected when that entropy lies further above the language's
usual value than any text of a labelled calibration sample did.

Texts are lower-cased; everything but letters counts as one space.  A text that
is null or has no letter gets ``und`` with score 0 and is rejected.  Ties go to
the language that sorts first.  Rows with a null label are not used for fitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import by_text_size
from quarry.llm.sampling import labelled_sample

ORDER = 4
SPACE = 32
#: Labelled rows per language used for fitting.
PER_LANGUAGE = 1500
#: One sampled row in so many calibrates the rejection instead of the models.
CALIBRATE = 5
#: Characters scored at a time, which bounds the memory that a long text takes.
BLOCK = 1 << 18
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def symbols(text: str, before: str = "") -> np.ndarray:
    """The letters of a lower-case text as numbers below 2**16, with one space for whatever lies between them.

    ``before`` is the character that precedes the text, if any.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = _letters()[codes]
    kept = is_letter.copy()
    kept[:1] |= before.isalpha()
    kept[1:] |= is_letter[:-1]
    return np.where(is_letter, codes & 0xFFFF, SPACE)[kept].astype(np.uint64)


def blocks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (text numbers, where each begins, keys of ORDER characters).

    A key ends at each symbol.  A long text is cut every BLOCK characters; the keys
    reach back over the cut.
    """
    pad = np.full(ORDER - 1, SPACE, np.uint64)
    numbers, parts, size = [], [], 0

    def packed() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = []
        for run in parts:
            key = np.zeros(len(run) - len(pad), np.uint64)
            for k in range(ORDER):
                key = key << np.uint64(16) | run[k : k + len(key)]
            keys.append(key)
        return np.array(numbers), np.cumsum([0, *map(len, keys[:-1])]), np.concatenate(keys)

    for number, text in enumerate(texts):
        lower, last = (text or "").lower(), pad
        for at in range(0, len(lower), BLOCK):
            part = symbols(lower[at : at + BLOCK], lower[max(at - 1, 0) : at])
            if not len(part):
                continue
            numbers.append(number)
            parts.append(np.concatenate([last, part]))
            last = parts[-1][-len(pad) :]
            size += len(part)
            if size >= BLOCK:
                yield packed()
                numbers, parts, size = [], [], 0
    if parts:
        yield packed()


def _tail(keys: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` characters of each key."""
    return keys & np.uint64((1 << 16 * length) - 1)


def _places(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in the sorted table, and whether it does."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass
class LanguageModels:
    """Sorted key arrays with one column of log-probabilities per language."""

    languages: list[str]
    keys: list[np.ndarray]
    log_p: list[np.ndarray]
    contexts: list[np.ndarray]
    log_backoff: list[np.ndarray]
    unseen: np.ndarray
    usual: np.ndarray
    limit: float = float("inf")

    def log_likelihoods(self, keys: np.ndarray) -> np.ndarray:
        """The log-probability of each key's last character after the others, in every language."""
        found = np.empty((len(keys), len(self.languages)), np.float32)
        at, known = _places(self.keys[-1], keys)
        found[known] = self.log_p[-1][at[known]]
        left = np.flatnonzero(~known)
        carried = np.zeros((len(left), len(self.languages)), np.float32)
        for order in range(ORDER, 0, -1):
            if order < ORDER:
                at, known = _places(self.keys[order - 1], _tail(keys[left], order))
                found[left[known]] = carried[known] + self.log_p[order - 1][at[known]]
                left, carried = left[~known], carried[~known]
            if order > 1 and len(left):
                at, known = _places(self.contexts[order - 1], _tail(keys[left], order) >> np.uint64(16))
                carried[known] += self.log_backoff[order - 1][at[known]]
        found[left] = carried + self.unseen
        return found

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of every text in every language, and the characters scored."""
        sums = np.zeros((len(texts), len(self.languages)))
        sizes = np.zeros(len(texts), np.int64)
        for numbers, begins, keys in blocks(texts):
            np.add.at(sums, numbers, np.add.reduceat(self.log_likelihoods(keys), begins, axis=0, dtype=np.float64))
            np.add.at(sizes, numbers, np.diff([*begins, len(keys)]))
        return -sums / np.maximum(sizes, 1)[:, None], sizes

    def excess(self, entropy: np.ndarray, sizes: np.ndarray, language: np.ndarray) -> np.ndarray:
        """How far each entropy lies above the language's usual one; short texts vary more."""
        return (entropy - self.usual[language]) / (0.1 + 1 / np.sqrt(np.maximum(sizes, 1)))


def estimate(languages: list[str], language: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> LanguageModels:
    """Interpolated Kneser-Ney models from counts of ORDER characters: one (language, key, count) per entry."""
    width = len(languages)
    grams = []
    for order in range(ORDER, 0, -1):
        table, place = np.unique(keys, return_inverse=True)
        seen = np.zeros((len(table), width))
        np.add.at(seen, (place, language), counts)
        grams.insert(0, (table, seen))
        lower = np.unique(np.stack([_tail(keys, order - 1), language.astype(np.uint64), keys >> np.uint64(16 * (order - 1))]), axis=1)
        keys, language, counts = lower[0], lower[1].astype(np.int64), np.ones(lower.shape[1])
    log_p, contexts, log_backoff = [], [], []
    lower_p = np.full((1, width), 1 / (len(grams[0][0]) + 1))
    for order, (table, seen) in enumerate(grams, 1):
        once, twice = (seen == 1).sum(axis=0), (seen == 2).sum(axis=0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        context, place = np.unique(table >> np.uint64(16), return_inverse=True)
        total, kinds = np.zeros((len(context), width)), np.zeros((len(context), width))
        np.add.at(total, place, seen)
        np.add.at(kinds, place, seen > 0)
        backoff = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        below = lower_p[np.searchsorted(grams[order - 2][0], _tail(table, order - 1))] if order > 1 else lower_p
        lower_p = np.maximum(seen - discount, 0) / np.maximum(total, 1)[place] + backoff[place] * below
        log_p.append(np.log(lower_p).astype(np.float32))
        contexts.append(context)
        log_backoff.append(np.log(backoff).astype(np.float32))
        if order == 1:
            unseen = np.log(backoff[0] * below[0]).astype(np.float32)
    return LanguageModels(languages, [t for t, _ in grams], log_p, contexts, log_backoff, unseen, np.zeros(width))


def fit_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = PER_LANGUAGE
) -> LanguageModels:
    """Fit models and the rejection limit on a bounded sample of labelled rows."""
    drawn = labelled_sample(docs, id_col, lang_col, per_language).select(
        F.col(lang_col).cast("string").alias("lang"),
        F.col(text_col).alias("text"),
        (F.pmod(F.xxhash64(F.lit("calibrate"), F.col(id_col).cast("string")), F.lit(CALIBRATE)) == 0).alias("calibrates"),
    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of: dict[str, list[str | None]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                of.setdefault(lang, []).append(text)
            for lang, texts in of.items():
                for _, _, keys in blocks(texts):
                    key, n = np.unique(keys, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(key)), pa.array(key.view(np.int64)), pa.array(n)], ["lang", "key", "n"]
                    )

    counts = (
        drawn.where("NOT calibrates")
        .mapInArrow(counted, "lang string, key long, n long")
        .groupBy("lang", "key")
        .agg(F.sum("n").alias("n"))
        .orderBy("lang", "key")
        .toArrow()
    )
    languages = sorted(set(counts["lang"].to_pylist()))
    if not languages:
        return estimate([UNKNOWN], np.zeros(1, np.int64), np.zeros(1, np.uint64), np.ones(1))
    place = {lang: k for k, lang in enumerate(languages)}
    models = estimate(
        languages,
        np.array([place[lang] for lang in counts["lang"].to_pylist()]),
        counts["key"].to_numpy().view(np.uint64),
        counts["n"].to_numpy().astype(float),
    )
    return _calibrated(models, drawn.where("calibrates"))


def _calibrated(models: LanguageModels, rows: DataFrame) -> LanguageModels:
    """Set each language's usual entropy and the largest excess that labelled texts show."""
    sent = rows.sparkSession.sparkContext.broadcast(models)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for batch in by_text_size(batches):
            entropy, sizes = own.entropies(batch["text"].to_pylist())
            lang = np.array([own.languages.index(x) if x in own.languages else -1 for x in batch["lang"].to_pylist()])
            good = np.flatnonzero((lang >= 0) & (sizes > 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang[good]), pa.array(entropy[good, lang[good]]), pa.array(sizes[good])], ["lang", "entropy", "size"]
            )

    found = rows.mapInArrow(measured, "lang long, entropy double, size long").toArrow()
    lang, entropy, size = (found[c].to_numpy() for c in ("lang", "entropy", "size"))
    for k in range(len(models.languages)):
        if (lang == k).any():
            models.usual[k] = np.average(entropy[lang == k], weights=np.minimum(size[lang == k], 1000))
    if len(lang):
        models.limit = 1.5 * max(float(models.excess(entropy, size, lang).max()), 1.0)
    return models


def identify_languages(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred, score (0 to 1), rejected."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(models)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        names = np.array([*own.languages, UNKNOWN], object)
        for batch in by_text_size(batches):
            entropy, sizes = own.entropies(batch["text"].to_pylist())
            best = entropy.argmin(axis=1)
            lowest = entropy[np.arange(len(best)), best]
            share = np.exp((lowest[:, None] - entropy) * (sizes / ORDER)[:, None])
            empty = sizes == 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(names[np.where(empty, len(own.languages), best)], pa.string()),
                    pa.array(np.where(empty, 0.0, 1 / share.sum(axis=1))),
                    pa.array(empty | (own.excess(lowest, sizes, best) > own.limit)),
                ],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(named, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not rejected, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(models)
    at = docs.columns.index(text_col)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for batch in by_text_size(batches, text_col):
            entropy, sizes = own.entropies(batch.column(at).to_pylist())
            best = entropy.argmin(axis=1)
            excess = own.excess(entropy[np.arange(len(best)), best], sizes, best)
            yield batch.filter(pa.array((sizes > 0) & (excess <= own.limit)))

    return docs.mapInArrow(kept, docs.schema)
