"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve the columns of `docs`. The data directory `sf_dir` contains the `documents` and `labels` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.llm.corpus import read_corpus
from edumart.llm.line_dedup import drop_repeated_lines
from edumart.llm.mixing import build_standard_mix
from edumart.llm.near_dedup import drop_near_duplicates
from edumart.llm.packing import build_packing_manifest
from edumart.llm.steps import run_stages
from edumart.llm.tokenization import get_word_vocabulary
from edumart.llm.toxicity import drop_toxic
from edumart.llm.toxicity_training import fit_on_training_split


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon trained on `labels`. Without labels, nothing is dropped."""
    return drop_toxic(
        docs, fit_on_training_split(docs, read_corpus(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical or similar lines, drop documents left empty, and recompute `n_chars` if present."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document once or twice according to its source's target. Documents with no words are dropped."""
    return build_standard_mix(docs).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into 2,048-token sequences. A repeated document is packed twice."""
    return build_packing_manifest(docs, get_word_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_targets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet in the shared directory."""
    steps = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES
    ]
    return run_stages(read_corpus(spark, sf_dir), steps)
