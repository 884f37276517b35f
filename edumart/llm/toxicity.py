"""Lexicon-based toxicity scoring. Scores full document texts in a single pass with no shuffle."""

import math
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edumart.llm.batches import Batches, map_batches
from edumart.llm.lexicon import Matcher, fold

THRESHOLD = 0.5
# Reference length for normalization: one term of weight 1 in a text of this many words has density 1.
TYPICAL_WORDS = 900


@dataclass(frozen=True)
class ToxicityModel:
    """Non-negative term `weights`, phrases that suppress matches (`exceptions`), and logistic coefficients.

    A clearly toxic term has weight 1. With the default coefficients, one such term flags a text under 50 words.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = ()
    slope: float = 3.0
    intercept: float = -5.0

    def scorer(self) -> Callable[[str], float]:
        """Return a scoring function. Each call builds a matching automaton, so reuse the result across texts."""
        matcher = Matcher(self.weights, self.exceptions)

        def score_text(text: str) -> float:
            normalized = fold(text)
            term_counts = Counter(hit.term for hit in matcher.hits(normalized))
            evidence = sum(
                self.weights[term] * math.sqrt(count)
                for term, count in term_counts.items()
            )
            logit = (
                self.slope * log_density(evidence, normalized.count(" ") - 1)
                + self.intercept
            )
            return (1 + math.tanh(logit / 2)) / 2

        return score_text


def log_density(evidence: float, word_count: int) -> float:
    """Return log1p of the evidence normalized by sqrt(length), the rate at which noise from random hits grows."""
    return math.log1p(evidence * math.sqrt(TYPICAL_WORDS / max(word_count, 1)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` between 0 and 1 to `docs`, replacing any existing column of that name.

    The score depends only on the text. Each matched term contributes weight * sqrt(count), and the sum is
    normalized by length. Null and empty texts score the same as any text with no matches.
    """
    return _score_documents(docs.drop("score"), model).select("row.*", "score")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, unchanged."""
    return (
        _score_documents(docs, model).filter(F.col("score") < threshold).select("row.*")
    )


def _score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    rows = docs.select(F.struct("*").alias("row"))
    return map_batches(
        rows,
        partial(_score_batches, model),
        rows.withColumn("score", F.lit(0.0)).schema,
    )


def _score_batches(model: ToxicityModel, batches: Batches) -> Iterator[pa.RecordBatch]:
    score_text = model.scorer()
    for batch in batches:
        scores = [score_text(text.as_py() or "") for text in batch["row"].field("text")]
        yield batch.append_column("score", pa.array(scores, pa.float64()))
