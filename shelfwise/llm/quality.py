"""Quality rules: counts of a text's defects, and a labelling of its lines as content or boilerplate.

A linear-chain conditional random field labels the lines of a text together.
It is fitted on a bounded sample of labelled documents, whose lines take the
document's label, and decoded by Viterbi's algorithm inside the tasks, for all
texts of a slice in step.  A text stays if enough of its words stand in content lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Words, mix, span_hashes, split_words, text_slices

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: Least share of a text's words in content lines.
MIN_CONTENT = 0.5
#: How much more a content line weighs in fitting than a boilerplate line, so that good texts are rarely lost.
CAUTION = 8
#: At most so many labelled documents are read to fit the model.
SAMPLE_DOCUMENTS = 1000

FEATURES = ("always", "symbols", "separators", "capitals", "marks", "digits", "repeated line", "repeated words", "same word again", "few words")
CONTENT, BOILERPLATE = 0, 1


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS, _BARS, _MARKS, _DIGITS = _table("#*$%&|<>"), _table("|"), _table("!?=/_{}[]~^"), _table("0123456789")
_CAPITALS, _SMALL = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _table("abcdefghijklmnopqrstuvwxyz")


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether it came before, and whether it occurs more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] |= same
    shared[order[:-1]] |= same
    return later, shared


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set flags between neighbouring bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


@dataclass
class Lines:
    """Measures of some texts, and of their lines that have words."""

    counts: dict[str, np.ndarray]  #: by text
    features: np.ndarray  #: a row for each line
    words: np.ndarray  #: of each line
    firsts: np.ndarray  #: number of the first line of each text, and the count of all


def measure(texts: list[bytes]) -> Lines:
    found: Words = split_words(texts)
    data, hashes, text_of = found.bytes(), found.hashes(), found.texts
    salt = mix(np.arange(1, len(texts) + 1, dtype=np.uint64))

    # Words in windows that the same text has more than once.
    last = found.firsts[1:][text_of]
    begins = np.flatnonzero(np.arange(len(hashes)) + REPEAT_WINDOW <= last)
    _, shared = _again(span_hashes(hashes, begins, begins + REPEAT_WINDOW) ^ salt[text_of[begins]])
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, begins[shared], 1)
    np.add.at(cover, begins[shared] + REPEAT_WINDOW, -1)
    repeated = np.cumsum(cover[:-1]) > 0

    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    first_words = np.searchsorted(found.starts, np.concatenate([starts, [len(data)]]))
    full = np.diff(first_words) > 0
    starts, ends = starts[full], ends[full]
    line_words = np.concatenate([first_words[:-1][full], [len(hashes)]])
    line_text = np.searchsorted(found.text_starts, starts, side="right") - 1
    later, _ = _again(found.hashes_of(starts, ends) ^ salt[line_text])

    counts = {
        "n_words": found.counts,
        "word_chars": _sums((data & 0xC0) != 0x80, found.text_starts) - _sums(_table(" \t\n\v\f\r")[data], found.text_starts),
        "n_symbols": _sums(_SYMBOLS[data], found.text_starts),
        "n_dup_lines": np.bincount(line_text[later], minlength=len(texts)),
        "n_repeat_words": _sums(repeated, found.firsts),
    }
    n_words = np.diff(line_words)
    sizes = np.maximum(ends - starts, 1)
    bounds = np.concatenate([starts, [len(data)]])
    share = lambda table: _sums(table[data], bounds) / sizes
    capitals, small = share(_CAPITALS), share(_SMALL)
    same_word = np.concatenate([[False], hashes[1:] == hashes[:-1]]) if len(hashes) else repeated
    features = [
        np.ones(len(starts)),
        np.minimum(share(_SYMBOLS) * 10, 2),
        np.minimum(share(_BARS) * 10, 2),
        capitals / np.maximum(capitals + small, 1e-9),
        np.minimum(share(_MARKS) * 10, 2),
        share(_DIGITS),
        later,
        _sums(repeated, line_words) / n_words,
        _sums(same_word, line_words) / n_words,
        n_words < 3,
    ]
    return Lines(counts, np.column_stack(features).astype(np.float64), n_words, np.searchsorted(line_text, np.arange(len(texts) + 1)))


@dataclass
class LineModel:
    """Weights of the line labelling: by feature and label, and from label to label."""

    emission: np.ndarray
    transition: np.ndarray

    def labels(self, features: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The likeliest labels of each text's lines; all texts advance a line at a time."""
        scores = features @ self.emission
        sizes = np.diff(firsts)
        order = np.argsort(-sizes, kind="stable")
        at, sizes = firsts[:-1][order], sizes[order]
        active = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), side="right")
        back = np.zeros(scores.shape, np.int8)
        best = scores.copy()
        for step, n in enumerate(active[1:], 1):
            line = at[:n] + step
            ways = best[line - 1][:, :, None] + self.transition
            back[line] = ways.argmax(axis=1)
            best[line] += ways.max(axis=1)
        labels = best.argmax(axis=1)
        for step in range(len(active) - 1, 0, -1):
            line = at[: active[step]] + step
            labels[line - 1] = back[line, labels[line]]
        return labels


def _gradient(scores: np.ndarray, transition: np.ndarray, gold: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the log-likelihood that every line of some equally long texts has the label ``gold``; scores: texts x lines x labels."""
    n, steps, _ = scores.shape
    ahead, behind = scores.copy(), np.zeros_like(scores)
    for t in range(1, steps):
        ways = ahead[:, t - 1, :, None] + transition
        ahead[:, t] += np.logaddexp(ways[:, 0], ways[:, 1])
        t = steps - t
        ways = (behind[:, t] + scores[:, t])[:, None, :] + transition
        behind[:, t - 1] = np.logaddexp(ways[:, :, 0], ways[:, :, 1])
    total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None, None]
    by_line = -np.exp(ahead + behind - total)
    by_line[:, :, gold] += 1
    pairs = ahead[:, :-1, :, None] + (behind + scores)[:, 1:, None, :] + transition - total[..., None]
    by_pair = -np.exp(pairs).sum(axis=(0, 1))
    by_pair[gold, gold] += n * (steps - 1)
    return by_line, by_pair


def fit_lines(samples: list[tuple[np.ndarray, int]], window: int = 8, steps: int = 150, rate: float = 0.2, decay: float = 1e-3) -> LineModel:
    """Fit the model by gradient ascent on texts' line features and labels, taken in pieces of up to ``window`` lines.

    Without samples of both labels there is nothing to learn, and every line counts as content.
    """
    emission, transition = np.zeros((len(FEATURES), 2)), np.zeros((2, 2))
    if {label for _, label in samples} != {CONTENT, BOILERPLATE}:
        emission[0, CONTENT] = 1
        return LineModel(emission, transition)
    pieces: dict[tuple[int, int], list[np.ndarray]] = {}
    for features, label in samples:
        for i in range(0, len(features), window):
            pieces.setdefault((len(features[i : i + window]), label), []).append(features[i : i + window])
    groups = [(np.stack(x), label) for (_, label), x in sorted(pieces.items(), key=lambda kv: kv[0])]
    lines = {label: sum(x.shape[0] * x.shape[1] for x, own in groups if own == label) for label in (CONTENT, BOILERPLATE)}
    weight = {CONTENT: CAUTION / (1 + CAUTION) / lines[CONTENT], BOILERPLATE: 1 / (1 + CAUTION) / lines[BOILERPLATE]}
    weights = [emission, transition]
    speed = [np.zeros_like(w) for w in weights]
    power = [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        slopes = [-decay * w for w in weights]
        for x, label in groups:
            by_line, by_pair = _gradient(x @ weights[0], weights[1], label)
            slopes[0] = slopes[0] + np.einsum("ntf,ntl->fl", x, by_line) * weight[label]
            slopes[1] = slopes[1] + by_pair * weight[label]
        for i, slope in enumerate(slopes):
            speed[i] = 0.9 * speed[i] + 0.1 * slope
            power[i] = 0.99 * power[i] + 0.01 * slope**2
            weights[i] = weights[i] + rate * (speed[i] / (1 - 0.9**step)) / (np.sqrt(power[i] / (1 - 0.99**step)) + 1e-8)
    return LineModel(*weights)


def learn_lines(documents: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> LineModel:
    """Fit the line labelling on at most ``most`` labelled documents of each quality, picked by their ids' hashes.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor); rows without either are left out.
    """
    known = labels.select("doc_id", "quality").dropna()
    picked = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2) for q in (0, 1)]
    sample = documents.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text"):
            found = measure(texts)
            cut = [found.features[a:b].astype(np.float32).tobytes() for a, b in zip(found.firsts, found.firsts[1:], strict=False)]
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "quality": rows.column("quality"), "lines": pa.array(cut, pa.binary())})

    fields = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, quality {labels.schema['quality'].dataType.simpleString()}, lines binary"
    found = sorted(sample.mapInArrow(features, fields).collect())
    read = lambda data: np.frombuffer(data, np.float32).reshape(-1, len(FEATURES)).astype(np.float64)
    return fit_lines([(read(r.lines), CONTENT if r.quality == 1 else BOILERPLATE) for r in found if r.lines])


def judge(texts: list[bytes], model: LineModel) -> dict[str, np.ndarray]:
    """Counts of every text, ``content_words``, ``base_failed`` and ``kept``."""
    found = measure(texts)
    content = np.where(model.labels(found.features, found.firsts) == CONTENT, found.words, 0)
    out = {**found.counts, "content_words": np.diff(np.concatenate([[0], np.cumsum(content)])[found.firsts])}
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
    out["kept"] = ~out["base_failed"] & (out["content_words"] >= MIN_CONTENT * out["n_words"])
    return out


def quality_report(df: DataFrame, model: LineModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and verdict of every row; a missing text has no words and fails."""
    numbers = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_words")
    flags = ("base_failed", "kept")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, text):
            found = judge(texts, model)
            columns = {name: pa.array(found[name].astype(np.int64)) for name in numbers} | {name: pa.array(found[name]) for name in flags}
            yield pa.RecordBatch.from_pydict({key: rows.column(key), **columns})

    fields = [f"`{key}` {df.schema[key].dataType.simpleString()}", *(f"{n} bigint" for n in numbers), *(f"{n} boolean" for n in flags)]
    return df.select(key, text).mapInArrow(report, ", ".join(fields))


def keep_good(df: DataFrame, model: LineModel, text: str = "text") -> DataFrame:
    """The rows of ``df`` whose text stays, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, text):
            yield rows.filter(pa.array(judge(texts, model)["kept"]))

    return df.mapInArrow(keep, df.schema)
