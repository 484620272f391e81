"""Queries that run the corpus operators with production settings.

Each query takes `(spark, data_dir)` and reads its inputs from `<data_dir>/<table>.parquet`. Large output values are
reported as SHA-256 digests, which can be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.llm import tokenizer
from viewledger.llm.crf import LinearChainCRF
from viewledger.llm.decontamination import decontaminate
from viewledger.llm.language_model import score_documents
from viewledger.llm.line_templates import drop_template_lines
from viewledger.llm.main_text import extract_main_text
from viewledger.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from viewledger.llm.quality_classifier import fit_line_model, score_quality
from viewledger.llm.quality_rules import clean_lines
from viewledger.llm.repeated_spans import remove_repeated_spans
from viewledger.llm.url_filter import filter_urls
from viewledger.session import create_small_dataframe

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a document is in `fold`, deterministically across runs and engines. A null id is in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a trigram model trained on 90% of the corpus."""
    scores = score_documents(_texts(spark, data_dir), training=~_in_fold(0, 10))
    return scores.selectExpr(
        "doc_id",
        "NOT trained_on AS held_out",
        *("n_tokens", "n_known", "train_tokens", "base_score", "score"),
        "pow(10, -score / n_tokens) AS perplexity",
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once and summarize the result for each document.

    The last two columns measure repeated passages of at least 50 words, whether or not they were removed.
    """
    return remove_repeated_spans(_texts(spark, data_dir), passage_words=50).selectExpr(
        *("doc_id", "n_bytes", "n_removed"),
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "n_passage_bytes",
        "CAST(size(passages) AS long) AS n_passages",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by applying `URL_RULES` to its URL and aliases."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts = filter_urls(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "alias_rule")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS long) AS n_chars"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amount and location of each document's word 13-gram overlap with benchmark items."""
    return decontaminate(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        *("doc_id", "n_words", "n_hit"),
        "CAST(size(item_ids) AS long) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        *("contaminated", "longest_match", "spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    round_tripped = tokenizer.round_trip(
        _texts(spark, data_dir), tokenizer.load_model()
    )
    return round_tripped.selectExpr(
        "doc_id", "n_tokens", "ids_sha256", "sha2(decoded, 256) AS decoded_sha256"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.8."""
    return cluster_near_duplicates(
        _texts(spark, data_dir), SimilarityConfig(shingle_words=4)
    ).drop("text_key")


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the line rules and return each document's metrics, cleaned text and `kept` flag."""
    return clean_lines(_texts(spark, data_dir)).drop("text")


def template_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template also appears in other documents."""
    return drop_template_lines(_texts(spark, data_dir)).drop("text")


def fit_quality_model(docs: DataFrame, data_dir: str) -> LinearChainCRF:
    """Fit the line model on labels from 75% of the documents, holding out the rest for evaluation."""
    return fit_line_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_in_fold(2, 4))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and low-quality line indices."""
    docs = _texts(spark, data_dir)
    scored = score_quality(docs, fit_quality_model(docs, data_dir))
    return scored.select(
        "doc_id", _in_fold(2, 4).alias("held_out"), "score", "predicted", "bad_lines"
    )
