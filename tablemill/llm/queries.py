"""Queries running the operators with production settings on ``documents``, ``pages``, ``labels``.

Each query takes a Spark session and the directory containing those tables. The SQL constants are
the equivalent DuckDB queries, for results that can be expressed in SQL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.frames import create_local_dataframe
from tablemill.llm.exact_dedup import DigestIndex, find_exact_duplicates
from tablemill.llm.html_text import extract_main_text
from tablemill.llm.mixing import assign_round_robin_weights, plan_mix
from tablemill.llm.pieces import PieceVocabulary, encode_pieces
from tablemill.llm.quality import QualityClassifier
from tablemill.llm.simhash import find_near_duplicates
from tablemill.llm.toxicity import ToxicityClassifier
from tablemill.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tablemill.llm.warc import archive_pages, read_warc
from tablemill.sources.tables import read_table
from tablemill.storage.workspace import new_output_path

SCORE_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    return _select_predictions(
        quality_classifier(docs, data_dir).score(docs), _is_quality_holdout()
    )


def quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Fit a classifier on the stored quality labels for ``docs``, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels").filter(
        ~_is_quality_holdout()
    )
    return QualityClassifier.fit(docs, labels.selectExpr("doc_id", "quality AS label"))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as sampled piece ids and add the digest of the decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, PieceVocabulary.load(), decoded="decoded").selectExpr(
        "doc_id",
        "piece_ids",
        "bigint(array_size(piece_ids)) AS n_pieces",
        "sha2(decoded, 256) AS decoded_sha256",
        "decoded <=> text AS lossless",
    )


def url_filter_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked based on its URL or an alias."""
    rules = create_local_dataframe(spark, URL_RULES, RULE_SCHEMA)
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


URL_RULE_MATCHES_SQL = f"""
WITH rules(action, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, parts.host, parts.path, rules.host || rules.path AS rule, action
FROM parts LEFT JOIN rules
    ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents into a new digest index and flag the one to keep per duplicate group."""
    index = DigestIndex(spark, new_output_path(spark, "digest-index"))
    return find_exact_duplicates(read_table(spark, data_dir, "documents"), index).drop(
        "row_hash", "repeats"
    )


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = keep_id AS kept, sha256(plain) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain
      FROM documents)
WINDOW same AS (PARTITION BY plain)
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back the response and revisit records.

    A response's size and digest are taken from its payload, and a revisit's from its header.
    """
    archive_dir = new_output_path(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir, "record_type IN ('response', 'revisit')")
    return records.selectExpr(
        "bigint(headers['page-id']) AS page_id",
        """if(record_type = 'response', octet_length(payload), bigint(headers['payload-length']))
           AS payload_bytes""",
        """if(record_type = 'response', sha1(payload), substring_index(payload_digest, ':', -1))
           AS payload_digest""",
        "record_type",
        "bigint(headers['refers-to-page-id']) AS refers_to",
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, last, NULL) AS refers_to
FROM (SELECT *, max(page_id) OVER (PARTITION BY payload) AS last,
          strlen(payload) >= 1000 AND page_id < last AS is_revisit
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a quarter of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _fold_id(4) == 2
    labels = read_table(spark, data_dir, "labels").filter(~is_holdout)
    classifier = ToxicityClassifier.fit(
        docs, labels.selectExpr("doc_id", "toxic AS label")
    )
    return _select_predictions(classifier.score(docs), is_holdout)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's contribution to a corpus-sized mix with source weights 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).drop(
        "row_hash", "repeats"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _is_quality_holdout() -> Column:
    return _fold_id(5) == 0


def _select_predictions(scored_df: DataFrame, is_holdout: Column) -> DataFrame:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_holdout.alias("held_out"), "score", predicted)
