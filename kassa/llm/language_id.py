"""Language identification by a small convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes. Each byte becomes a learned vector,
filters of several widths slide over the window, the strongest response of each
filter is kept, and a softmax layer turns those into language probabilities. The
probabilities of all windows, weighted by their bytes, decide about the text.

The network is trained in numpy on labelled texts; windows come from anywhere in
them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.columns import unused_name

WINDOW = 256
#: Bytes that a filter of each kind sees, filters of each kind, and bytes between two positions.
WIDTHS, FILTERS, STRIDE = (2, 4, 6), 10, 1
BYTE_VALUES = 8
#: Labelled documents per language that the network is trained on, about, and windows from each of them.
TRAINING_DOCUMENTS, TRAINING_WINDOWS = 1_000, 8
#: Share of the windows that are cut short, to 8 bytes or more, so that the network learns to judge short texts.
SHORT_WINDOWS = 0.5
#: Given to texts without a letter.
UNDETERMINED = "und"
_BATCH = 256


def _filter_mask() -> np.ndarray:
    """Filters share one width; the weights beyond their own are held at zero."""
    mask = np.zeros((max(WIDTHS), BYTE_VALUES, len(WIDTHS) * FILTERS), np.float32)
    for i, width in enumerate(WIDTHS):
        mask[:width, :, i * FILTERS : (i + 1) * FILTERS] = 1
    return mask.reshape(-1, mask.shape[-1])


@dataclass
class LanguageModel:
    """Weights of the network; ``languages`` names its outputs."""

    languages: list[str]
    bytes_: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, languages: list[str], seed: int) -> LanguageModel:
        rng = np.random.default_rng(seed)
        mask = _filter_mask()
        small = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        return cls(languages, small(256, BYTE_VALUES), small(*mask.shape) * mask, np.zeros(mask.shape[1], np.float32), small(mask.shape[1], len(languages)), np.zeros(len(languages), np.float32))

    def _views(self, windows: np.ndarray) -> np.ndarray:
        """What the filters see at each position: ``(windows, positions, bytes x values)``."""
        seen = np.lib.stride_tricks.sliding_window_view(windows, max(WIDTHS), axis=1)[:, ::STRIDE]
        return self.bytes_[seen].reshape(*seen.shape[:2], -1)

    def strongest(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's strongest response in a window, its position, and what the filters saw."""
        views = self._views(windows)
        responses = views @ self.filters
        at = responses.argmax(axis=1)
        best = np.take_along_axis(responses, at[:, None], axis=1)[:, 0]
        return np.maximum(best + self.filter_bias, 0), at, views

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of ``windows``, an array of bytes with ``WINDOW`` columns."""
        responses = (self._views(windows) @ self.filters).max(axis=1)
        return _softmax(np.maximum(responses + self.filter_bias, 0) @ self.output + self.output_bias)

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Language probabilities of whole texts, one row each; an empty text has zeros."""
        counts = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
        total = np.zeros((len(texts), len(self.languages)))
        sizes = np.array([len(t) for t in texts])
        held, owners = [], []

        def flush() -> None:
            data = np.frombuffer(b"".join(held), np.uint8).reshape(-1, WINDOW)
            of = np.repeat(owners, [len(h) // WINDOW for h in held])
            weight = np.full(len(of), WINDOW)
            last = np.r_[of[1:] != of[:-1], True]
            # The last window of a text is filled up with zero bytes.
            weight[last] = [(s - 1) % WINDOW + 1 if done else WINDOW for s, done in zip(sizes[of[last]], finished)]
            for i in range(0, len(data), _BATCH):
                np.add.at(total, of[i : i + _BATCH], self.probabilities(data[i : i + _BATCH]) * weight[i : i + _BATCH, None])

        finished: list[bool] = []
        size = 0
        for i, text in enumerate(texts):
            # A very long text is taken in parts.
            for start in range(0, int(counts[i]) * WINDOW, _BATCH * 64 * WINDOW):
                part = text[start : start + _BATCH * 64 * WINDOW]
                held.append(part.ljust(-(-len(part) // WINDOW) * WINDOW, b"\0"))
                owners.append(i)
                finished.append(start + len(part) == len(text))
                size += len(held[-1])
                if size >= _BATCH * 16 * WINDOW:
                    flush()
                    held.clear(), owners.clear(), finished.clear()
                    size = 0
        if held:
            flush()
        return total / np.maximum(sizes, 1)[:, None]


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(languages: list[str], windows: np.ndarray, labels: np.ndarray, steps: int = 1_800, seed: int = 7) -> LanguageModel:
    """Fit the network to labelled windows by Adam; batches hold each language equally often."""
    model, rng, mask = LanguageModel.random(languages, seed), np.random.default_rng(seed), _filter_mask()
    names = ("bytes_", "filters", "filter_bias", "output", "output_bias")
    moments = {n: (np.zeros_like(getattr(model, n)), np.zeros_like(getattr(model, n))) for n in names}
    members = [np.flatnonzero(labels == k) for k in range(len(languages))]
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(m, 64 // len(members) + 1) for m in members])
        batch = windows[rows]
        best, at, views = model.strongest(batch)
        error = _softmax(best @ model.output + model.output_bias)
        error[np.arange(len(rows)), labels[rows]] -= 1
        error /= len(rows)
        back = (error @ model.output.T) * (best > 0)
        # Only the strongest position of each filter carries an error back.
        seen = np.take_along_axis(views, at[:, :, None], axis=1)
        to_bytes = np.zeros_like(model.bytes_)
        at_bytes = batch[np.arange(len(rows))[:, None, None], at[:, :, None] * STRIDE + np.arange(max(WIDTHS))]
        flow = back[:, :, None] * model.filters.T[None]
        np.add.at(to_bytes, at_bytes, flow.reshape(*at_bytes.shape, BYTE_VALUES))
        gradients = (to_bytes, np.einsum("bf,bfv->vf", back, seen) * mask, back.sum(0), best.T @ error, error.sum(0))
        for name, gradient in zip(names, gradients):
            mean, square = moments[name]
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            change = (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            setattr(model, name, (getattr(model, name) - 0.01 * (1 - step / (steps + 1)) * change).astype(np.float32))
    return model


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", order: str = "doc_id", documents: int = TRAINING_DOCUMENTS) -> LanguageModel | None:
    """Train on the rows of ``docs`` that have a text and a language (None if there are none).

    About ``documents`` rows of each language take part, picked by a hash of
    ``order``, and ``TRAINING_WINDOWS`` windows from anywhere in each text.
    """
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).cast("binary").alias("text"), F.xxhash64(order).alias("pick"))
    counts = {r["lang"]: r["count"] for r in labelled.where("lang is not null and text is not null").groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    share: Column = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, documents / counts[k]))))[F.col("lang")]
    picked = labelled.where("lang is not null and text is not null").where(F.pmod("pick", F.lit(1_000_000)) < share * 1_000_000)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, content, seed in zip(batch["lang"], batch["text"], batch["pick"]):
                rng = np.random.default_rng(seed % 2**32)
                sizes = np.where(rng.random(TRAINING_WINDOWS) < SHORT_WINDOWS, 2 ** rng.uniform(3, np.log2(WINDOW), TRAINING_WINDOWS), WINDOW).astype(int)
                starts = (rng.random(TRAINING_WINDOWS) * np.maximum(1, len(content) - sizes + 1)).astype(int)
                rows += [(name, content[i : i + size].ljust(WINDOW, b"\0")) for i, size in zip(starts, sizes) if content]
            yield pd.DataFrame(rows, columns=["lang", "window"])

    rows = picked.mapInPandas(cut, "lang string, window binary").toPandas().sort_values(["lang", "window"])
    known = [k for k in languages if (rows["lang"] == k).any()]
    if not known:
        return None
    windows = np.frombuffer(b"".join(rows["window"]), np.uint8).reshape(-1, WINDOW)
    return train(known, windows, rows["lang"].map(known.index).to_numpy())


def with_language(docs: DataFrame, model: LanguageModel | None, text: str = "text", out: str = "language") -> DataFrame:
    """Add the struct ``out``: the ``lang`` of the whole text and its probability ``score``.

    Null texts and texts without a letter, and all texts where there is no model,
    have language ``und`` and score 0. A column already named ``out`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def languages(texts: pd.Series) -> pd.DataFrame:
        network = shared.value
        judged = [bool(network and t and any(map(str.isalpha, t))) for t in texts]
        found = pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0})
        if any(judged):
            shares = network.predict([t.encode() for t, use in zip(texts, judged) if use])
            found.loc[judged, "lang"] = np.array(network.languages, object)[shares.argmax(axis=1)]
            found.loc[judged, "score"] = np.clip(shares.max(axis=1), 0, 1)
        return found

    return docs.withColumn(out, languages(text))


def with_clear_language(docs: DataFrame, model: LanguageModel | None, text: str = "text", least_score: float = 0.4) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the model's languages with a probability of ``least_score`` or more.

    Null texts and texts without a letter go. All rows stay where there is no model.
    """
    if model is None:
        return docs
    found = unused_name(docs, "language")
    clear = (F.col(found)["lang"] != UNDETERMINED) & (F.col(found)["score"] >= least_score)
    return with_language(docs, model, text, found).where(clear).drop(found)
