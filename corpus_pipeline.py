"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage consumes the full output of the previous one, and all but the last preserve the input
schema. ``run`` materializes every stage's output to shared storage, so losing an executor means
recomputing at most part of one stage. Each output is deleted once the next one is fully written.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import make_unique_name
from tablemill.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tablemill.llm.mixing import assign_round_robin_weights, mix_sources
from tablemill.llm.pieces import PieceVocabulary, encode_pieces
from tablemill.llm.queries import SCORE_THRESHOLD, SOURCE_WEIGHTS, quality_classifier
from tablemill.llm.simhash import drop_near_duplicates
from tablemill.sources.tables import read_table
from tablemill.storage.workspace import materialize_steps, new_output_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the stored labels and drop low-scoring documents."""
    return quality_classifier(docs, sf_dir).keep_good(docs, SCORE_THRESHOLD)


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the document with the smallest id."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, new_output_path(spark, "digest-index"))
    )


def deduplicate_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampling duplicates rows."""
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled piece ids. ``lossless`` flags whether the text round-trips."""
    decoded_col = make_unique_name("decoded", docs.columns)
    encoded_df = encode_pieces(docs, PieceVocabulary.load(), decoded=decoded_col)
    metrics = {
        "n_pieces": F.array_size("piece_ids").cast("long"),
        "lossless": F.col(decoded_col).eqNullSafe(F.col("text")),
    }
    return encoded_df.withColumns(metrics).drop("text", decoded_col)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", deduplicate_exact),
    ("simhash_near_dedup", deduplicate_near),
    ("source_mixing", resample_sources),
    ("sentencepiece_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materializing each output as Parquet."""
    steps = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return materialize_steps(read_table(spark, sf_dir, "documents"), steps)
