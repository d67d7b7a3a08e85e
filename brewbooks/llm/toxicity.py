"""Toxicity by compression distance.

Two Zstandard dictionaries are learned, one of ordinary words and one of what sets toxic text apart. A
window of text that gets shorter with the second one as well says something that toxic texts say. How
much shorter counts as toxic is calibrated on labelled texts that no dictionary has seen. Words are
compressed as digests of one length: so a short word saves as much as a long one, and shared syllables
save nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewbooks.llm.scratch import Scratch

_WORDS = re.compile(r"[^\W\d_]+").findall
_WINDOW = 8


def _words(text: str) -> list[str]:
    return _WORDS(text.lower())


def _digests(words: Iterable[str]) -> bytes:
    return b"".join(map(xxhash.xxh3_128_digest, words))


def _pieces(word: str) -> set[str]:
    """A word with the spaces around it, whole and in pieces of five characters; none if it is shorter."""
    padded = f" {word} "
    return {padded, *(padded[i : i + 5] for i in range(len(padded) - 4))} if len(padded) > 4 else set()


def _telling(toxic: Sequence[list[str]], ordinary: Sequence[list[str]], share: float, ratio: float) -> set[str]:
    """Words and pieces of words that at least `share` of the toxic texts use, and `ratio` times as often as others do."""

    def counts(texts: Sequence[list[str]]) -> Counter:
        words, pieces = Counter(w for text in texts for w in set(text)), Counter()
        for word, n in words.items():
            for piece in _pieces(word):
                pieces[piece] += n
        return pieces

    often, seldom = counts(toxic), counts(ordinary)
    return {
        p
        for p, n in often.items()
        if n >= max(3, share * len(toxic)) and (n + 0.5) / (len(toxic) + 1) > ratio * (seldom[p] + 0.5) / (len(ordinary) + 1)
    }


def _dictionary(texts: Sequence[list[str]], words: int) -> bytes:
    """Digests of the words that most texts use; the commonest stand last, where they are cheapest to refer to."""
    common = Counter(word for text in texts for word in dict.fromkeys(text)).most_common(words)
    return _digests(word for word, _ in reversed(common))


@dataclass
class CompressionDistance:
    """Fitted dictionaries and the calibration of their distances."""

    ordinary: bytes = b""
    toxic: bytes = b""
    weights: np.ndarray = field(default_factory=lambda: np.array([-20.0, 0, 0, 0, 0]))

    def __post_init__(self) -> None:
        self._lengths = None

    def __getstate__(self) -> dict:
        return {"ordinary": self.ordinary, "toxic": self.toxic, "weights": self.weights, "_lengths": None}

    def features(self, text: str) -> list[float]:
        """1, the roots of the three largest savings in percent of a window, and the log of the number of windows."""
        if self._lengths is None:
            # no headers, and no matches by chance
            how = zstandard.ZstdCompressionParameters.from_level(
                3, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False, min_match=6
            )
            self._lengths = [
                zstandard.ZstdCompressor(
                    dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=how
                ).compress
                for d in (self.ordinary, self.ordinary + self.toxic)
            ]
        plain, telling = self._lengths
        words = _words(text)
        windows = [_digests(words[i : i + _WINDOW]) for i in range(0, len(words), _WINDOW)]
        # roots, because a window's first telling word says more than its next
        saved = sorted((max(0.0, 100 * (1 - len(telling(w)) / len(plain(w)))) ** 0.5 for w in windows), reverse=True)[:3]
        return [1.0, *saved, *[0.0] * (3 - len(saved)), float(np.log1p(len(windows)))]

    def score(self, text: str | None) -> float:
        """From 0 to 1; higher means that the label toxic is likelier."""
        features = self.features(text or "") if self.toxic else [1.0, 0.0, 0.0, 0.0, 0.0]
        return float(1 / (1 + np.exp(-np.clip(np.dot(features, self.weights), -30, 30))))


def _calibrated(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    penalty = np.diag([1e-6, *[ridge] * (x.shape[1] - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * len(y), x.T @ (y - p) - penalty @ weights * len(y))
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit(texts: Sequence[str], toxic: Sequence[int], *, share: float = 0.025, ratio: float = 40) -> CompressionDistance:
    """Dictionaries from two thirds of the texts, their calibration from the rest.

    Without both labels, or if nothing sets toxic texts apart, every text scores the share of toxic ones.
    """
    labels = np.asarray(toxic, float)
    for_dictionaries = np.array([xxhash.xxh3_64_intdigest(t.encode("utf-8", "surrogatepass")) % 3 > 0 for t in texts], bool)
    words = [_words(t) if use else [] for t, use in zip(texts, for_dictionaries, strict=True)]
    of = lambda label: [w for w, use, y in zip(words, for_dictionaries, labels, strict=True) if use and y == label and w]
    telling = _telling(of(1), of(0), share, ratio) if len(labels) else set()
    samples = [kept for w in of(1) if (kept := [x for x in w if _pieces(x) & telling])]
    prior = float(np.clip((labels.sum() + 0.5) / (len(labels) + 1), 1e-6, 1 - 1e-6)) if len(labels) else 0.0
    constant = CompressionDistance(weights=np.array([np.log(prior / (1 - prior)) if prior else -20.0, 0, 0, 0, 0]))
    held = ~for_dictionaries
    if not samples or len(set(labels[held])) < 2:
        return constant
    model = CompressionDistance(_dictionary(of(0), 1 << 13), _dictionary(samples, 1 << 10))
    x = np.array([model.features(t) for t, use in zip(texts, held, strict=True) if use])
    model.weights = _calibrated(x, labels[held])
    return model


def toxicity(text: Column, model: CompressionDistance) -> Column:
    """The score of each whole text. A null text counts as empty."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return run(text.cast("string"))


def fit_on_labels(docs: DataFrame, labels: DataFrame, learn: str, *, sample_rows: int = 6000, sample_bytes: int = 1 << 16) -> CompressionDistance:
    """Fits on at most `sample_rows` labelled texts of up to `sample_bytes`, picked by a hash of doc_id.

    `labels` has doc_id and toxic (0 or 1; null labels are ignored, of several the highest counts) and
    `learn` is the condition on doc_id for a label to be used.
    """
    chosen = labels.where(f"toxic IS NOT NULL AND doc_id IS NOT NULL AND ({learn})").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = Scratch(docs.sparkSession, "toxicity").table(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * sample_rows), "labels")
    texts = docs.select("doc_id", "text").where(f"text IS NOT NULL AND octet_length(text) <= {sample_bytes}").join(chosen, "doc_id")
    rows = texts.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(sample_rows).collect()
    return fit([r.text for r in rows], [int(r.toxic > 0) for r in rows])
