"""Text quality: logistic regression on hashed word n-grams, learned with follow-the-regularised-leader updates.

Features are single words, word pairs, and the same for word shapes, which
carry over to words that were never seen in training; a further one marks a
word that repeats the one before. Each is hashed to a weight, so the model has
a fixed size and a text's score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.words import mixed, runs, slices, words_of

BITS = 18


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts in one array, and where each text's features start."""
    words = words_of(texts)
    codes, shapes, text = words.codes(), words.shapes(), words.text_of_word()
    same_text = text[1:] == text[:-1]
    repeated = (codes[1:] == codes[:-1]) & same_text
    kinds = [(codes, text), (shapes, text), (runs(codes, 2)[same_text], text[1:][same_text]),
             (runs(shapes, 2)[same_text], text[1:][same_text]), (np.ones(repeated.sum(), np.uint64), text[1:][repeated])]
    found = np.concatenate([mixed(c + np.uint64(i)) >> np.uint64(64 - BITS) for i, (c, _) in enumerate(kinds)])
    owner = np.concatenate([t for _, t in kinds])
    order = np.argsort(owner, kind="stable")
    return found[order].astype(np.int32), np.searchsorted(owner[order], np.arange(words.texts + 1))


def learn(texts: pa.Array, labels: np.ndarray, passes: int = 4, rate: float = 2.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights learned from labelled texts; the last one is the constant term.

    Follow-the-regularised-leader (FTRL-proximal): each weight has its own
    learning rate and stays zero until its gradients outweigh ``l1``.
    """
    leader, squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    rng = np.random.default_rng(1)
    rows = []
    for part in slices(pa.record_batch({"text": texts})):
        found, first = features(part["text"])
        for start, end in zip(first[:-1], first[1:], strict=True):
            at, counts = np.unique(found[start:end], return_counts=True)
            rows.append((at.astype(np.int32), counts.astype(np.int32)))

    def weights(at) -> np.ndarray:
        z = leader[at]
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(squares[at])) / rate + l2)

    for _ in range(passes):
        for i in rng.permutation(len(labels)):
            at, counts = rows[i]
            x = np.append(counts / np.sqrt(np.square(counts, dtype=np.int64).sum() or 1), 1.0)
            at = np.append(at, 1 << BITS)
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[i]) * x
            grown = squares[at] + gradient**2
            leader[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
            squares[at] = grown
    return weights(slice(None)).astype(np.float32)


def scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Each text's probability of label 1; a text without words gets the constant term's."""
    found, first = features(texts)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keys, counts = np.unique((owner.astype(np.int64) << BITS) | found, return_counts=True)
    owner, at = keys >> BITS, keys & ((1 << BITS) - 1)
    total = np.bincount(owner, weights[at] * counts, len(first) - 1)
    length = np.sqrt(np.bincount(owner, np.square(counts.astype(float)), len(first) - 1))
    return 1 / (1 + np.exp(-np.clip(total / np.maximum(length, 1) + weights[-1], -30, 30)))


def train_quality_model(labelled: DataFrame, sample: int = 8_000, sample_bytes: int = 64 << 20) -> np.ndarray:
    """Learn from ``text`` and ``label`` (0 or 1) of at most ``sample`` rows, chosen by a hash of ``doc_id``.

    The sample's texts take at most ``sample_bytes`` together, and none of them
    more than a sixteenth of that, so that one task can hold them.
    Rows without a label or a text are skipped. Without any row the model
    scores every text 0.5. One task learns from the sample, and only the
    weights, a megabyte, come back.
    """
    usable = F.col("label").isNotNull() & (F.octet_length("text") <= sample_bytes // 16)
    rows = labelled.where(usable).select("doc_id", "text", F.col("label").cast("double"))
    # The smallest hashes are chosen. Those above twice the expected limit go first, so that not every task sends ``sample`` texts.
    share = min(1.0, 2 * sample / max(1, rows.count()))
    likely = rows.where(F.xxhash64("doc_id") <= min(2**63 - 1, int(share * 2**64) - 2**63))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    so_far = F.sum(F.octet_length("text").cast("long")).over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    chosen = likely.orderBy(*order).limit(sample).withColumn("so_far", so_far).where(F.col("so_far") <= sample_bytes).drop("so_far")

    def learned(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id").combine_chunks()
        weights = learn(table["text"].combine_chunks(), table["label"].to_numpy())
        return pa.table({"weights": pa.array([weights.tobytes()], pa.binary())})

    found = chosen.withColumn("model", F.lit(0)).groupBy("model").applyInArrow(learned, "weights binary").first()
    return np.frombuffer(bytes(found["weights"]), np.float32) if found else np.zeros((1 << BITS) + 1, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1 by ``text`` alone.

    Null and empty texts get the score of a text without words. All other
    columns stay as they are; a column named ``score`` is replaced.
    """
    kept = docs.drop("score")
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(scores(part["text"], sent.value))], names=[*part.schema.names, "score"]
                )

    schema = type(kept.schema)(list(kept.schema.fields)).add("score", "double")
    return kept.mapInArrow(score, schema)
