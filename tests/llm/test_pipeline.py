import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    conflicting_columns,
    documents,
    prose,
    words,
)
from viewledger.llm import tokenizer
from viewledger.session import create_small_dataframe

NOTICE = "This very line stands under many of the documents."
ITEM = prose(24, "item")


def write_inputs(spark, input_dir, rows, labels):
    docs = documents(
        spark, rows, **conflicting_columns("score", "clean_text", "others")
    ).withColumn("n_chars", F.length("text"))
    docs.write.parquet(f"{input_dir}/documents.parquet")
    create_small_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    create_small_dataframe(
        spark, [(1, ITEM)], "item_id long, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    clean_rows = [(n, f"{prose(160, n)}\n{NOTICE}") for n in range(30)]
    # These texts are deliberately corrupted with symbols.
    noisy_rows = [(n, prose(160, n).replace(" ", "### ")) for n in range(30, 50)]
    cases = [
        (100, prose(400, "copied")),
        (101, prose(400, "copied")),
        (102, prose(408, "copied")),
        *((110 + n, f"{prose(400, 'popular')}\n{prose(8, n + 500)}") for n in range(8)),
        (120, f"{prose(80, 120)}\n{ITEM}"),
        (121, f"{prose(800, 121)}\n{ITEM}"),
        (122, prose(400, "popular")),
        (123, prose(80, "popular")),
    ]
    labels = [(n, int(n < 30)) for n in range(50)]
    return write_inputs(
        spark,
        tmp_path_factory.mktemp("planted"),
        clean_rows + noisy_rows + cases + EDGE_CASE_ROWS[:3] + EDGE_CASE_ROWS[5:],
        labels,
    )


def test_each_stage_removes_expected_documents_and_preserves_schema(
    spark, planted, tmp_path
):
    docs, removed_ids = spark.read.parquet(f"{planted}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, planted).write.parquet(f"{tmp_path}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == input_docs.dtypes
        removed_ids[name] = {
            row.doc_id
            for row in input_docs.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        }
    assert removed_ids == {
        "quality_classifier": {*range(30, 50), 9001, 9002, 9003},
        "line_dedup": {123},
        "near_dedup": {101, 102, *range(111, 118), 122, 9006},
        "decontamination": {120},
    }
    result = docs.collect()
    texts = {row.doc_id: row.text for row in result}
    assert (texts[0], texts[1]) == (f"{prose(160, 0)}\n{NOTICE}", prose(160, 1))
    assert (
        texts[110].startswith(prose(400, "popular"))
        and texts[121] == f"{prose(800, 121)}\n."
    )
    assert all(row.n_chars == len(row.text) for row in result)
    assert_passed_through(result, "score", "clean_text", "others")


def test_line_dedup_exempts_only_duplicates_removed_by_near_dedup(spark, as_if_huge):
    def make_line(n_words, seed):
        return " ".join(words(n_words, seed))

    def make_variants(first_id, shared_text, n_unique_words):
        return {
            n: f"{shared_text}\n{make_line(n_unique_words, n)}"
            for n in range(first_id, first_id + 6)
        }

    notice = make_line(200, "notice")
    # These share 84 of 120 shingles, a Jaccard similarity of 0.7.
    edited = make_variants(10, make_line(88, "edited"), 18)
    # The last document in each group shares 80 of the first one's shingles (out of 100 and 101, respectively).
    truncated = make_variants(20, f"{make_line(82, 'cut')}\nThe end", 20) | {
        26: f"{make_line(82, 'cut')}\nTHE END"
    }
    too_short = make_variants(30, f"{make_line(82, 'short')}\nSo long", 21) | {
        36: f"{make_line(82, 'short')}\nSO LONG"
    }
    similar_with_notice = make_variants(40, f"{notice}\n{make_line(40, 'brief')}", 15)
    similar_without_notice = make_variants(50, make_line(100, "plain"), 2)
    similar_without_notice |= {
        n: f"{similar_without_notice[n]}\n{notice}" for n in (50, 51)
    }
    texts = (
        {0: notice}
        | edited
        | truncated
        | too_short
        | similar_with_notice
        | similar_without_notice
    )

    cleaned_df = corpus_pipeline.drop_recurring_lines(
        spark, documents(spark, list(texts.items())), ""
    )
    assert dict(corpus_pipeline.keep_one_of_each(spark, cleaned_df, "").collect()) == {
        **{n: texts[n] for n in (0, 10, 20, 30)},
        **{
            n: texts[n].rpartition("\n")[2]
            for first_id in (10, 20, 30, 40)
            for n in range(first_id + 1, first_id + 6)
        },
        36: "SO LONG",
        40: texts[40].removeprefix(f"{notice}\n"),
        50: texts[50].removesuffix(f"\n{notice}"),
    }


def test_pipeline_outputs_token_ids_that_decode_to_retained_texts(spark, small_dir):
    result = tokenizer.decode(
        corpus_pipeline.run(spark, small_dir), tokenizer.load_model()
    ).collect()
    assert len({row.text for row in result}) == len(result) > 100
    assert all(
        row.decoded == row.text and row.n_tokens == len(row.ids) for row in result
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [])).collect()
        == []
    )
