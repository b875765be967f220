"""Language identification with a small byte-level convolutional network.

The network reads fixed-length windows of UTF-8 bytes. Filters of several widths slide over each
window, every filter keeps its strongest response (max pooling), and a softmax layer turns the
pooled responses into language probabilities. Because the input is one byte value per position,
a filter of width ``w`` is ``w`` tables of 256 weights and a convolution is ``w`` table look-ups,
which numpy runs over whole batches of windows.

Training runs on a bounded sample of labelled windows; prediction covers every window of every
text, in the tasks that read the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.llm.common import unit_hash, utf8_batches

WINDOW_BYTES = 512
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 8
WINDOWS_PER_BATCH = 64
UNDETERMINED = "und"


@dataclass(frozen=True)
class ByteConvNet:
    """Trained weights. ``taps[j]`` holds, for every byte value, what it adds to each filter when
    it stands at offset ``j``; filters are ordered by width, so later taps touch a suffix."""

    labels: tuple[str, ...]
    taps: tuple[np.ndarray, ...]
    bias: np.ndarray
    out_weights: np.ndarray
    out_bias: np.ndarray


def _first_filter(tap: int) -> int:
    """Index of the first filter that is wide enough to have a weight at offset ``tap``."""
    return FILTERS_PER_WIDTH * sum(width <= tap for width in FILTER_WIDTHS)


def _responses(taps: tuple[np.ndarray, ...], windows: np.ndarray) -> np.ndarray:
    """Filter responses at every position where the widest filter fits: (windows, positions,
    filters)."""
    n, length = windows.shape
    flat = windows.reshape(-1).astype(np.intp)
    total = taps[0][flat]
    for j in range(1, len(taps)):
        total[:-j, _first_filter(j):] += taps[j][flat[j:]]
    return total.reshape(n, length, -1)[:, :length - len(taps) + 1]


def _logits(net: ByteConvNet, windows: np.ndarray) -> np.ndarray:
    pooled = np.maximum(_responses(net.taps, windows).max(axis=1) + net.bias, 0)
    return pooled @ net.out_weights + net.out_bias


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_network(windows: np.ndarray, targets: np.ndarray, labels: tuple[str, ...],
                  epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 7) -> ByteConvNet:
    """Fit the network on byte windows (``uint8``, one row each) by Adam on the cross-entropy.

    The gradient of a max-pooled filter flows only through the position that won.
    """
    rng = np.random.default_rng(seed)
    filters = FILTERS_PER_WIDTH * len(FILTER_WIDTHS)
    taps = [np.zeros((256, filters - _first_filter(j)), np.float32) for j in range(max(FILTER_WIDTHS))]
    for tap in taps:
        tap += rng.normal(0, 0.3, tap.shape).astype(np.float32)
    params = [*taps, np.zeros(filters, np.float32),
              rng.normal(0, 0.2, (filters, len(labels))).astype(np.float32),
              np.zeros(len(labels), np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), batch):
            pick = order[start:start + batch]
            x, y = windows[pick], targets[pick]
            bias, out_weights, out_bias = params[-3:]
            responses = _responses(tuple(params[:-3]), x)
            won = responses.argmax(axis=1)
            pooled = np.take_along_axis(responses, won[:, None, :], axis=1)[:, 0] + bias
            hidden = np.maximum(pooled, 0)
            delta = _softmax(hidden @ out_weights + out_bias)
            delta[np.arange(len(y)), y] -= 1
            delta /= len(y)
            back = (delta @ out_weights.T) * (pooled > 0)
            gradients = []
            for j, tap in enumerate(params[:-3]):
                first = _first_filter(j)
                gradient = np.zeros_like(tap)
                seen = np.take_along_axis(x, won[:, first:] + j, axis=1)
                np.add.at(gradient, (seen, np.arange(tap.shape[1])[None, :]), back[:, first:])
                gradients.append(gradient)
            gradients += [back.sum(0), hidden.T @ delta, delta.sum(0)]
            step += 1
            for p, g, (m, v) in zip(params, gradients, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return ByteConvNet(labels, tuple(params[:-3]), *params[-3:])


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into windows of ``WINDOW_BYTES`` (the last one zero-padded); every byte lies in
    exactly one window. Returns the windows and, for each, the index of its text."""
    lengths = np.diff(offsets)
    counts = np.maximum(1, -(-lengths // WINDOW_BYTES))
    starts = np.concatenate([[0], np.cumsum(counts)])
    buffer = np.zeros(int(starts[-1]) * WINDOW_BYTES, np.uint8)
    for i, at in enumerate((starts[:-1] * WINDOW_BYTES).tolist()):
        buffer[at:at + int(lengths[i])] = data[offsets[i]:offsets[i + 1]]
    return buffer.reshape(-1, WINDOW_BYTES), np.repeat(np.arange(len(lengths)), counts)


def _text_probabilities(net: ByteConvNet, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Language probabilities of each text: softmax of the mean window output, every window
    weighted by the bytes it holds."""
    windows, owner = windows_of(data, offsets)
    filled = np.minimum(np.diff(offsets)[owner] - (np.arange(len(owner)) - np.searchsorted(owner, owner)) * WINDOW_BYTES,
                        WINDOW_BYTES).clip(1).astype(np.float64)
    logits = np.concatenate([_logits(net, windows[i:i + WINDOWS_PER_BATCH])
                             for i in range(0, len(windows), WINDOWS_PER_BATCH)])
    total = np.zeros((len(offsets) - 1, len(net.labels)))
    np.add.at(total, owner, logits * filled[:, None])
    return _softmax(total / np.bincount(owner, weights=filled)[:, None])


def train_language_model(docs: DataFrame, usable: Column, id_column: str = "doc_id",
                         text_column: str = "text", label_column: str = "lang",
                         windows_per_label: int = 1500) -> ByteConvNet | None:
    """Train on the rows where ``usable`` holds and the label is not null.

    About ``windows_per_label`` texts per label are drawn by a hash of their id (a bounded
    sample, whatever the size of the table), and one window at a hashed position is taken from
    each. Returns None where no labelled text has a letter.
    """
    labelled = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                           F.col(label_column).alias("label"), usable.alias("usable")
                           ).where("usable and label is not null and text is not null")
    counts = {row["label"]: row["n"] for row in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    share = F.element_at(F.create_map(*[F.lit(v) for label, n in counts.items()
                                        for v in (label, min(1.0, windows_per_label / n))]), F.col("label"))
    room = F.greatest(F.length("text") - F.lit(WINDOW_BYTES * 3 // 4), F.lit(1))
    start = F.pmod(F.xxhash64("id", F.lit("window")), room) + 1
    sample = (labelled.where(unit_hash("id") < share)
              .select("label", F.col("text").substr(start.cast("int"), F.lit(WINDOW_BYTES)).alias("piece"))
              .where(F.col("piece").rlike(r"\p{L}")).collect())
    if not sample:
        return None
    sample.sort(key=lambda row: (row["label"], row["piece"]))
    labels = tuple(sorted({row["label"] for row in sample}))
    windows = np.zeros((len(sample), WINDOW_BYTES), np.uint8)
    for i, row in enumerate(sample):
        piece = row["piece"].encode()[:WINDOW_BYTES]
        windows[i, :len(piece)] = np.frombuffer(piece, np.uint8)
    targets = np.array([labels.index(row["label"]) for row in sample])
    return train_network(windows, targets, labels)


def identify_language(docs: DataFrame, net: ByteConvNet | None, id_column: str = "doc_id",
                      text_column: str = "text", *carried: Column) -> DataFrame:
    """``id, <carried columns>, lang_pred, score`` for every row of ``docs``.

    ``score`` is the probability of the predicted language. A null text, or one without a letter,
    is ``und`` with score 0; so is every text where there is no network (``None``). Repeated rows
    give repeated results, an empty table gives an empty one, and other columns are not read.
    """
    texts = docs.select(F.col(id_column), *carried,
                        F.when(F.col(text_column).rlike(r"\p{L}"), F.col(text_column)).alias("__text"))
    kept = texts.schema.fields[:-1]
    schema = T.StructType([*kept, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in utf8_batches(batches, "__text"):
            readable = np.diff(offsets) > 0
            labels = np.full(batch.num_rows, UNDETERMINED, dtype=object)
            scores = np.zeros(batch.num_rows)
            if net is not None and readable.any():
                p = _text_probabilities(net, data, offsets)
                labels[readable] = np.array(net.labels, dtype=object)[p.argmax(axis=1)][readable]
                scores[readable] = p.max(axis=1)[readable]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(labels, pa.string()), pa.array(scores)],
                names=[f.name for f in schema.fields])

    return texts.mapInArrow(predict, schema)
