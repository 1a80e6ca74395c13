"""From raw documents to token ids: filter, deduplicate, decontaminate, pseudonymize and encode.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage but the last returns only the columns of
``documents``. Empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalwatch.llm.bpe import encode_documents
from signalwatch.llm.decontamination import mark_contamination
from signalwatch.llm.jaccard import Similarity, drop_near_duplicates
from signalwatch.llm.pii import replace_personal_data
from signalwatch.llm.quality import extract_document_features, fit_quality_model
from signalwatch.llm.settings import WORD_TOKENIZER, surrogate_secret, training_labels
from signalwatch.llm.vocabulary import tokenizer_path
from signalwatch.runtime import build_session, scratch_tables, stored
from signalwatch.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null texts and wordless ones.

    Predictions depend only on the text, so duplicate rows are all kept or all dropped.
    """
    model = fit_quality_model(
        extract_document_features(docs), training_labels(spark, sf_dir)
    )
    return model.score(docs).filter("predicted = 1").select(*DOCUMENT_COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% Jaccard similarity on 5-word shingles).

    Texts with no words are all kept. Rows with a null id are dropped, and duplicate ids are
    reduced to one row.
    """
    similarity = Similarity(shingle_words=5, percent=80)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), similarity)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark n-grams. Null texts are kept."""
    flagged_df = mark_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars``. Nulls are preserved."""
    masked_df = replace_personal_data(docs, surrogate_secret(spark))
    return masked_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and the decoded text's SHA-256 for each row.

    Null text is encoded as an empty string.
    """
    path = tokenizer_path(WORD_TOKENIZER)
    encoded_df = encode_documents(docs, path, splits_at_spaces=True, with_decoded=True)
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", pseudonymize),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    The final result is written to ``output_path``, which must not exist, or to the shared
    directory if no path is given.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir), output_path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
