"""Quality scores for documents, learned from preferences between pairs of labelled documents.

A Bradley-Terry model says that document i is preferred to j with probability ``sigmoid(s_i - s_j)``.  Here
``s`` is a weighted sum of features of the whole text, so the weights follow from a logistic loss on feature
differences of pairs (one good, one bad document).  Documents are then cut at a quantile of the score.

Training uses every labelled document.  They are dealt into blocks by a hash, and each good document of a block is
compared with each bad one, so the work grows with the labels.  Scoring reads every text once, with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from jobprep.context import reliable_checkpoint
from jobprep.operators.stats import quantiles

PUNCTUATION = b".,;:?'\"()-"
CLOSING = b".!?"


def text_features(text: str | None) -> list[float]:
    """Features of a whole text: shares of character kinds, word and line statistics.  Null counts as empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    if not raw:
        return [0.0] * N_FEATURES
    seen = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256).astype(float)
    size = len(raw)
    words = raw.split()
    n = max(1, len(words))
    kinds = max(1, len(set(words)))
    lines = raw.split(b"\n")
    letters = max(1.0, seen[65:91].sum() + seen[97:123].sum() + seen[128:].sum())
    marks = seen[33:48].sum() + seen[58:65].sum() + seen[91:97].sum() + seen[123:127].sum()
    usual = seen[list(PUNCTUATION)].sum()
    closing = seen[list(CLOSING)].sum()
    shares = seen / size
    spread = -float((shares[shares > 0] * np.log(shares[shares > 0])).sum())
    return [
        1.0,
        math.log1p(n),
        math.log1p(n) ** 2 / 10,
        seen[65:91].sum() / letters,
        seen[48:58].sum() / size,
        (marks - usual) / n,
        usual / n,
        math.log1p(closing) - math.log1p(n),
        seen[33] / n,
        seen[128:].sum() / size,
        (size - n) / n / 10,
        math.log(kinds / n),
        math.log(kinds) / math.log(n + 1),
        float(n > 4 * kinds),
        len(set(lines)) / len(lines),
        math.log1p(len(lines)),
        spread,
        seen[list(b"<>{}[]=/\\|")].sum() / n,
        float(n < 20),
    ]


N_FEATURES = 19


@dataclass(frozen=True)
class PairwiseRanker:
    """Weights of the features, and how a raw score turns into a probability-like one."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float  # raw score at the chosen quantile of the training documents
    slope: float
    at_cut: float  # the final score given to documents at the cut

    def raw(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.mean) / self.scale) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1, rising with the raw score; ``at_cut`` at the quantile cut."""
        z = self.slope * (self.raw(x) - self.cut) + math.log(self.at_cut / (1 - self.at_cut))
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def block_loss(x: np.ndarray, n_good: int, w: np.ndarray) -> np.ndarray:
    """Gradient and curvature, in one array, of the logistic loss over all pairs of the first ``n_good`` rows and the rest."""
    up, down = x[:n_good], x[n_good:]
    wrong = 1 / (1 + np.exp(np.clip((up @ w)[:, None] - (down @ w)[None, :], -500, 500)))  # chance the model gives to the wrong order
    gradient = wrong.sum(axis=0) @ down - wrong.sum(axis=1) @ up
    bend = wrong * (1 - wrong)
    across = up.T @ bend @ down
    curvature = (up.T * bend.sum(axis=1)) @ up + (down.T * bend.sum(axis=0)) @ down - across - across.T
    return np.concatenate([gradient, curvature.ravel(), [wrong.size]])


def fit_weights(blocks: DataFrame, mean: np.ndarray, scale: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights by Newton's method on the mean loss of all pairs.  A block has its features in ``x``, good documents first."""
    w = np.zeros(N_FEATURES)
    for _ in range(25):

        def losses(batches: Iterator[pa.RecordBatch], w: np.ndarray = w) -> Iterator[pa.RecordBatch]:
            total = np.zeros(N_FEATURES * (N_FEATURES + 1) + 1)
            for batch in batches:
                for n_good, x in zip(batch["n_good"].to_pylist(), batch["x"]):
                    total += block_loss((x.values.to_numpy().reshape(-1, N_FEATURES) - mean) / scale, n_good, w)
            yield pa.RecordBatch.from_pydict({"total": [total.tolist()]})

        total = np.sum([r.total for r in blocks.mapInArrow(losses, "total array<double>").collect()], axis=0)
        gradient = total[:N_FEATURES] / total[-1] + ridge * w
        curvature = total[N_FEATURES:-1].reshape(N_FEATURES, N_FEATURES) / total[-1] + ridge * np.eye(N_FEATURES)
        step = np.linalg.solve(curvature, gradient)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w


@F.arrow_udf(ArrayType(DoubleType()))
def features(text: pa.Array) -> pa.Array:
    """Column of ``text_features``."""
    return pa.array([text_features(x) for x in text.to_pylist()], type=pa.list_(pa.float64()))


def labelled_features(docs: DataFrame, labels: DataFrame, good: Column, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(x, _good, _order)``: features and label of every labelled document, and a hash of its id and text.

    Texts are measured where they are read, so that the join with the labels moves a few numbers per document.
    """
    chosen = labels.select(F.col(id_col).alias("_labelled"), good.cast("boolean").alias("_good")).where(F.col("_good").isNotNull())
    measured = docs.select(F.col(id_col).alias("_id"), features(text).alias("x"), F.xxhash64(id_col, text).alias("_order"))
    return measured.join(chosen, F.col("_id") == F.col("_labelled")).select("x", "_good", "_order")


def train(docs: DataFrame, labels: DataFrame, good: Column, id_col: str = "doc_id", text: str = "text",
          at_cut: float = 0.5, quantile: float | None = None, block: int = 500) -> PairwiseRanker:
    """Learn a ranker from all labelled documents.

    ``labels`` has one row per labelled id and ``good`` says from it whether that document is good; rows where
    it is null are left out, as are ids without a document.  ``quantile`` places the cut; by default it is the share of
    bad documents, so that as many documents fall below the cut as were labelled bad.  Without both kinds of label there
    are no preferences: every document then scores the same, above the cut only if the labels are good.  About ``block``
    documents are compared with each other, more if one kind is rare.
    """
    rows = reliable_checkpoint(labelled_features(docs, labels, good, id_col, text))
    each = [F.col("x")[i] for i in range(N_FEATURES)]
    known = rows.agg(F.count_if("_good").alias("up"), F.count_if(~F.col("_good")).alias("down"),
                     F.array(*[F.avg(x) for x in each]).alias("mean"), F.array(*[F.stddev_pop(x) for x in each]).alias("scale")).first()
    if not known.up or not known.down:
        flat = np.zeros(N_FEATURES)
        return PairwiseRanker(flat, flat + 1, flat, 1.0 if known.down else -1.0, 1.0, at_cut)
    mean, scale = np.array(known.mean), np.array(known.scale)
    scale[scale < 1e-9] = 1.0
    n_blocks = max(1, min((known.up + known.down) // block, min(known.up, known.down) // 10))
    in_order = F.array_sort(F.collect_list(F.struct((~F.col("_good")).alias("bad"), "_order", "x")))
    blocks = reliable_checkpoint(
        rows.groupBy(F.pmod("_order", F.lit(n_blocks)).alias("_block")).agg(F.count_if("_good").alias("n_good"), in_order.alias("_rows"))
        .select("n_good", F.flatten("_rows.x").alias("x")))
    ranker = PairwiseRanker(mean, scale, fit_weights(blocks, mean, scale), 0.0, 1.0, at_cut)

    @F.arrow_udf("double")
    def raw(x: pa.Array) -> pa.Array:
        return pa.array(ranker.raw(x.flatten().to_numpy().reshape(-1, N_FEATURES)), type=pa.float64())

    at = known.down / (known.up + known.down) if quantile is None else quantile
    # Half way between the scores on either side, so that a gap between good and bad is cut in its middle.
    # Scores are saved, as each pass and each filter over them would else compute them again, in a Python worker of its own.
    scores = reliable_checkpoint(rows.select(raw("x").alias("s")))
    sides = quantiles(scores, "s", [at * 0.98, at + (1 - at) * 0.02], out="q").first().q
    return replace(ranker, cut=float(np.mean(sides)))


def quality_score(ranker: PairwiseRanker, text: Column) -> Column:
    """Score of each text between 0 and 1; null and empty texts get the score of an empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = [text_features(x) for x in texts.to_pylist()]
        return pa.array(ranker.score(np.array(rows).reshape(-1, N_FEATURES)), type=pa.float64())

    return score(text)
