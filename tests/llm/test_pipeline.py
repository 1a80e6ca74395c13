from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from signalwatch.llm.settings import WORD_TOKENIZER
from signalwatch.llm.vocabulary import tokenizer_path
from signalwatch.runtime import stored
from signalwatch.sources.tables import read_table, create_small_table
from tests.llm.support import collect_by_id, make_documents, random_words

COPY, NEAR_COPY, LEAK, PRIVATE, NULL, EMPTY = range(100, 106)
GOOD_DOC_IDS = set(range(50))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus of clean and corrupted documents, plus a test case for each stage."""
    rng = random.Random(20)
    folder = tmp_path_factory.mktemp("corpus")
    clean_texts = [
        " ".join(random_words(rng, rng.randrange(60, 200))) for _ in range(52)
    ]
    item_text = " ".join(random_words(rng, 30))
    texts = [
        *clean_texts[:50],
        *(text.replace(" ", "### ") for text in clean_texts[:50]),
    ]
    texts += [
        clean_texts[0],
        clean_texts[1] + " more",
        f"{clean_texts[50]} {item_text}",
        clean_texts[51] + " jo@example.org",
    ]
    docs_df = make_documents(spark, [*texts, None, ""]).selectExpr(
        "*",
        "string(NULL) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    labels_df = spark.range(100).selectExpr("id AS doc_id", "int(id < 50) AS quality")
    benchmark_df = create_small_table(
        spark, [(1, item_text)], "item_id long, text string"
    )
    for name, df in {
        "documents": docs_df,
        "labels": labels_df,
        "benchmark": benchmark_df,
    }.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tables):
    docs_df = original_df = read_table(spark, tables, "documents")
    expected_ids = GOOD_DOC_IDS | {COPY, NEAR_COPY, LEAK, PRIVATE}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [(), (COPY, NEAR_COPY), (LEAK,), ()]
    ):
        docs_df = stored(stage(spark, docs_df, tables))
        expected_ids = expected_ids.difference(dropped_ids)
        assert (
            docs_df.dtypes == original_df.dtypes
            and collect_by_id(docs_df).keys() == expected_ids
        )
    (redacted_row,) = docs_df.exceptAll(original_df).collect()
    assert redacted_row.doc_id == PRIVATE and "example" not in redacted_row.text

    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    cleaned_by_id = collect_by_id(docs_df)
    encoded_by_id = collect_by_id(corpus_pipeline.run(spark, tables))
    assert encoded_by_id.keys() == cleaned_by_id.keys()
    for doc_id, row in encoded_by_id.items():
        ids = tokenizer.encode(cleaned_by_id[doc_id].text, add_special_tokens=False).ids
        digest = hashlib.sha256(tokenizer.decode(ids, False).encode()).hexdigest()
        assert row[1:] == (len(ids), ids, digest)


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality", [None, 7, 7]),
        ("near_duplicates", [7, NULL, EMPTY, 200]),
        ("decontamination", [None, 7, 7, NULL, EMPTY, 200]),
        ("pii", [None, 7, 7, NULL, EMPTY, 200]),
        ("bpe", [None, 7, 7, NULL, EMPTY, 200]),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, tables, name, ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = read_table(spark, tables, "documents")
    null_id_df = docs_df.filter("doc_id = 8").withColumn("doc_id", F.lit(None))
    long_text_df = null_id_df.withColumns(
        {"doc_id": F.lit(200), "text": F.repeat(F.lit("### "), 200_000)}
    )
    edge_cases_df = (
        docs_df.union(docs_df.filter("doc_id = 7"))
        .union(null_id_df)
        .union(long_text_df)
    )
    edge_cases_df = edge_cases_df.withColumns(
        dict.fromkeys(("predicted", "contaminated", "component_id"), F.lit("x"))
    )
    result_df = stage(spark, edge_cases_df, tables).filter(
        f"doc_id IS NULL OR doc_id = 7 OR doc_id >= {NULL}"
    )
    assert [
        row.doc_id for row in result_df.select("doc_id").orderBy("doc_id").collect()
    ] == ids
    assert stage(spark, docs_df.limit(0), tables).collect() == []
