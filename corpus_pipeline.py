"""From raw documents to the token ids of a training corpus, in five stages.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the directory
containing `labels.parquet` and `benchmark.parquet`. Every stage except the last returns the same columns as `docs`,
including any extra columns, and updates `n_chars` if it shortens the text. The first stage filters out documents whose
text is null or has no words; the third deduplicates rows with the same id and text. Nulls in other columns pass
through, and empty input produces empty output.

Usage: `spark-submit corpus_pipeline.py FOLDER OUTPUT`.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.llm import tokenizer
from viewledger.llm.decontamination import decontaminate
from viewledger.llm.line_templates import drop_template_lines
from viewledger.llm.near_duplicates import drop_near_duplicates
from viewledger.llm.quality_classifier import score_quality
from viewledger.llm.queries import fit_quality_model, read_table
from viewledger.session import build_session
from viewledger.sources.scratch import ScratchSpace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored_df = score_quality(_pack_columns(docs), fit_quality_model(docs, sf_dir))
    return _unpack_columns(scored_df.filter("predicted = 1"), docs)


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines matching recurring templates, and drop documents left blank as a result.

    Template lines are retained in the first document containing them and in its near duplicates. Otherwise, an article
    with many near duplicates would be removed entirely, or reduced to fragments that are no longer similar, before
    the next stage could select one copy to keep.
    """
    cleaned_df = drop_template_lines(_pack_columns(docs), keep_first=True)
    is_shortened = F.col("n_dropped_lines") > 0
    return _unpack_columns(
        cleaned_df.filter(~is_shortened | F.col("clean_text").rlike(r"\S")),
        docs,
        is_shortened,
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (five-word shingles, similarity threshold of 0.8)."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents, and remove benchmark passages from documents with only minor overlap."""
    checked_df = decontaminate(
        _pack_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(
        checked_df.filter("NOT contaminated"), docs, F.col("n_hit") > 0
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids (`ids`) and token count (`n_tokens`)."""
    return tokenizer.encode(docs, tokenizer.load_model())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_recurring_lines),
    ("near_dedup", keep_one_of_each),
    ("decontamination", remove_benchmark_text),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents.parquet`.

    Each result is written to the shared folder and read by the next stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch = ScratchSpace(spark)
    for _, stage in STAGES:
        docs = scratch.replace(stage(spark, docs, sf_dir))
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except `text` into a struct so an operator's output columns can't overwrite them."""
    return docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS others")


def _unpack_columns(
    packed_df: DataFrame, docs: DataFrame, is_shortened: Column | None = None
) -> DataFrame:
    """Restore the columns of `docs`, updating `text` and `n_chars` from `clean_text` where `is_shortened` is true."""
    columns = {
        name: F.col("text") if name == "text" else F.col("others")[name]
        for name in docs.columns
    }
    if is_shortened is not None:
        for name, expr in (
            ("text", F.col("clean_text")),
            ("n_chars", F.length("clean_text")),
        ):
            if name in columns:
                columns[name] = F.when(
                    is_shortened, expr.cast(docs.schema[name].dataType)
                ).otherwise(columns[name])
    return packed_df.select(*(expr.alias(name) for name, expr in columns.items()))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "folder",
        help="location of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="new Parquet folder for the kept documents and their ids"
    )
    options = parser.parse_args()
    run(build_session(), options.folder).write.parquet(options.output)
