"""Quality rules: text statistics, and content or boilerplate labels for the lines of a text.

A linear-chain conditional random field reads the non-empty lines of a whole text in order,
each as a few yes/no features, and Viterbi decoding marks each line as content or
boilerplate. A text stays when enough of its words lie in content lines.

The field is fitted on lines of documents labelled good or bad. Such labels hold for
documents, not lines, so a line-by-line model first tells which lines of bad documents
look like those of good ones; these count as content.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import map_rows, raw_text

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
# Labelled documents that the field is fitted on, at most: those with the smallest id hashes.
TRAINING_DOCUMENTS = 2000
# Longer documents are fitted on in pieces of so many lines.
SEQUENCE_LINES = 16

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_LOWER = bytes(range(ord("a"), ord("z") + 1))
_DIGITS = b"0123456789"
_MARKUP = b"{}[]()=;\\/_~^"
_ENDS = (b".", b"!", b"?", b":", b'"', b")", b"\xe2\x80\xa6", b"\xe2\x80\x9d", b"\xc2\xbb")
FEATURES = (
    "always", "one to three words", "over ten words", "a symbol", "a symbol in every tenth word",
    "a symbol in every second word", "repeated marks", "repeated marks in every fourth word", "half in capitals",
    "no closing mark", "small first letter", "equal to an earlier line", "a tenth digits", "a twentieth markup",
    "long words", "short words", "an address",
)


def line_features(line: bytes, repeated: bool) -> tuple[int, int]:
    """(bits of the features in ``FEATURES`` that hold, words) of a line with at least one word."""
    words = len(line.split())
    size = len(line)
    symbols = size - len(line.translate(None, SYMBOLS))
    marks = line.count(b"!!") + line.count(b"??")
    upper = size - len(line.translate(None, _UPPER))
    lower = size - len(line.translate(None, _LOWER))
    digits = size - len(line.translate(None, _DIGITS))
    markup = size - len(line.translate(None, _MARKUP))
    bare = line.strip()
    holds = (
        True,
        words <= 3,
        words > 10,
        symbols > 0,
        10 * symbols > words,
        2 * symbols > words,
        marks > 0,
        4 * marks > words,
        upper > lower,
        not bare.endswith(_ENDS),
        bare[0] in _LOWER,
        repeated,
        10 * digits > size,
        20 * markup > size,
        size > 15 * words,
        size < 4 * words,
        b"http" in line or b"www." in line or b"@" in line,
    )
    return sum(1 << i for i, held in enumerate(holds) if held), words


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Words lying in a window of ``width`` words that occurs at least twice."""
    count = len(words) - width + 1
    if count < 2:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    windows = ids[:count]
    for i in range(1, width):
        _, windows = np.unique(windows * len(known) + ids[i : count + i], return_inverse=True)
    twice = np.bincount(windows)[windows] > 1
    covered = np.zeros(len(words), dtype=bool)
    for i in range(width):
        covered[i : count + i] |= twice
    return int(covered.sum())


def lines_of(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """(features, words) of each line with a word, and how many of them equal an earlier line."""
    seen: set[bytes] = set()
    found = []
    for line in text.split(b"\n"):
        if line.strip():
            found.append(line_features(line, line in seen))
            seen.add(line)
    features, words = (np.array(x, dtype=np.int64) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    return features, words, len(found) - len(seen)


@dataclass
class LineField:
    """Weights of a two-label linear chain; positive scores speak for content."""

    weights: np.ndarray
    change: np.ndarray

    def content(self, features: np.ndarray) -> np.ndarray:
        """Whether each line is content, by Viterbi decoding of the whole sequence."""
        scores = (unpacked(features) @ self.weights).tolist()
        (bb, bc), (cb, cc) = self.change.tolist()
        if not scores:
            return np.zeros(0, dtype=bool)
        boiler, content = 0.0, scores[0]
        came_from = [(False, True)]  # no label comes before the first line
        for score in scores[1:]:
            to_boiler = content + cb > boiler + bb
            to_content = content + cc >= boiler + bc
            came_from.append((to_boiler, to_content))
            boiler, content = (
                content + cb if to_boiler else boiler + bb,
                (content + cc if to_content else boiler + bc) + score,
            )
        label = content >= boiler
        labels = np.zeros(len(scores), dtype=bool)
        for i in range(len(scores) - 1, -1, -1):
            labels[i] = label
            label = came_from[i][label]
        return labels


def unpacked(features: np.ndarray) -> np.ndarray:
    return ((features[..., None] >> np.arange(len(FEATURES))) & 1).astype(float)



def fit_line_model(inputs: np.ndarray, bad: np.ndarray, rounds: int = 30, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps, both classes weighted alike."""
    importance = np.where(bad, 0.5 / max(1, bad.sum()), 0.5 / max(1, (~bad).sum())) * len(bad)
    weights = np.zeros(inputs.shape[1])
    for _ in range(rounds):
        likely = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (importance * (~bad - likely)) - penalty * weights
        bend = (inputs * (importance * likely * (1 - likely))[:, None]).T @ inputs + penalty * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def fit_line_field(documents: list[tuple[np.ndarray, bool]], rounds: int = 150, rate: float = 0.2, penalty: float = 1e-3) -> LineField | None:
    """Fit the field on (line features, is good) of labelled documents; None unless both kinds occur."""
    documents = [(f, good) for f, good in documents if len(f)]
    if len({good for _, good in documents}) < 2:
        return None
    kinds, kind = np.unique(np.concatenate([f for f, _ in documents]), return_inverse=True)
    inputs = unpacked(kinds)
    bad = np.concatenate([np.full(len(f), not good) for f, good in documents])
    alike = inputs @ fit_line_model(inputs[kind], bad) >= 0
    content = ~bad | alike[kind]
    starts = np.concatenate([np.arange(a, b, SEQUENCE_LINES) for a, b in _spans([len(f) for f, _ in documents])])
    ends = np.minimum(np.append(starts[1:], len(kind)), starts + SEQUENCE_LINES)
    places = starts[:, None] + np.arange(SEQUENCE_LINES)
    real = places < ends[:, None]
    places = np.where(real, places, 0)
    x, y = kind[places], (content[places] & real).astype(int)
    theta = np.zeros(len(FEATURES) + 4)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        slope = _slope(theta, inputs, x, y, real) / max(1, real.sum()) - penalty * theta
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta = theta + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return LineField(theta[:-4], theta[-4:].reshape(2, 2))


def _spans(sizes: list[int]) -> list[tuple[int, int]]:
    ends = np.cumsum(sizes).tolist()
    return list(zip([0, *ends[:-1]], ends))


def _slope(theta: np.ndarray, inputs: np.ndarray, x: np.ndarray, y: np.ndarray, real: np.ndarray) -> np.ndarray:
    """Gradient of the log-likelihood: observed minus expected features and changes of label.

    ``inputs`` has the features of each kind of line, ``x`` the kind of each line.
    """
    weights, change = theta[:-4], theta[-4:].reshape(2, 2)
    score = np.stack([np.zeros(real.shape), (inputs @ weights)[x]], axis=-1)
    steps = real.shape[1]
    ahead = np.zeros_like(score)
    ahead[:, 0] = score[:, 0]
    for t in range(1, steps):
        ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + change, axis=1) + score[:, t]
    back = np.zeros_like(score)
    for t in range(steps - 2, -1, -1):
        later = np.logaddexp.reduce(change + (score[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
        back[:, t] = np.where(real[:, t + 1, None], later, 0.0)
    joint = ahead + back
    total = np.logaddexp(joint[..., 0], joint[..., 1])
    likely = np.exp(joint[..., 1] - total)
    slope = np.bincount(x.ravel(), ((y - likely) * real).ravel(), len(inputs)) @ inputs
    pairs = ahead[:, :-1, :, None] + change + (score[:, 1:] + back[:, 1:])[:, :, None, :]
    both = real[:, 1:]
    expected = (np.exp(pairs - total[:, 1:, None, None]) * both[..., None, None]).sum(axis=(0, 1))
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1][both], y[:, 1:][both]), 1)
    return np.concatenate([slope, (seen - expected).ravel()])


def train_line_field(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str) -> LineField | None:
    """Fit on at most ``TRAINING_DOCUMENTS`` labelled documents; only line features leave the executors."""
    chosen = (
        labels.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("good"))
        .where("id IS NOT NULL AND good IS NOT NULL")
        .orderBy(F.xxhash64("id"), "id", "good")
        .limit(TRAINING_DOCUMENTS)
    )

    def per_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [lines_of(t)[0].tobytes() for t in batch["text"].to_pylist()]
        return pa.record_batch({"lines": pa.array(found, pa.binary()), "good": batch["good"]})

    texts = raw_text(docs, id_column, text_column).join(chosen, "id")
    rows = map_rows(texts, per_slice, "lines binary, good int").collect()
    return fit_line_field([(np.frombuffer(r.lines, np.int64), r.good > 0) for r in rows])


RESULT = (
    "id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content_share double, base_failed boolean, kept boolean"
)


def assess(docs: DataFrame, field: LineField | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Statistics and verdict of every row of ``docs``, over its whole text.

    Words are runs without ASCII white space. Too few words, or too many words in repeated
    three-word windows, reject a text at once (``base_failed``); otherwise the share of
    words in content lines decides. A null or empty text has no words and is rejected.
    Without a fitted field (no labels of both kinds) only the first two rules apply.
    Repeated rows and repeated or null ids get a row each, other columns are ignored, and an empty
    table gives an empty one.
    """

    def per_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for text in batch["text"].to_pylist():
            words = text.split()
            n_words = len(words)
            features, line_words, n_dup_lines = lines_of(text)
            n_repeat = repeated_window_words(words)
            word_chars = len(text.decode("utf-8", "replace")) - (len(text) - sum(map(len, words)))
            n_symbols = len(text) - len(text.translate(None, SYMBOLS))
            failed = n_words < MIN_WORDS or 100 * n_repeat > MAX_REPEATED_PERCENT * n_words
            share = 1.0 if n_words else 0.0
            if field is not None and n_words:
                share = float(line_words[field.content(features)].sum() / n_words)
            kept = not failed and share >= MIN_CONTENT_SHARE
            out.append((n_words, word_chars, n_symbols, n_dup_lines, n_repeat, share, failed, kept))
        columns = [pa.array(c) for c in zip(*out)]
        return pa.record_batch([batch["id"], *columns], schema=batch_schema)

    long = pa.int64()
    kinds = (long, long, long, long, long, long, pa.float64(), pa.bool_(), pa.bool_())
    batch_schema = pa.schema([(part.split()[0], kind) for part, kind in zip(RESULT.split(", "), kinds)])
    return map_rows(raw_text(docs, id_column, text_column), per_slice, RESULT)
