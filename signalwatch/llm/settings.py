"""Settings shared by the named corpus queries and the corpus pipeline."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalwatch.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
COUNTING_RANKS = "byte_bpe_50k.tiktoken"
SHARDS = 8
SECRET_CONFIG_KEY = "spark.signalwatch.surrogateSecret"
_PUBLIC_SECRET = "not a secret"


def surrogate_secret(spark: SparkSession) -> str:
    """Return the session's surrogate secret, or an insecure default for reproducible trial runs."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        logging.getLogger(__name__).warning(
            "%s is unset: surrogates can be traced", SECRET_CONFIG_KEY
        )
    return secret or _PUBLIC_SECRET


def is_held_out() -> Column:
    """Flag the 25% of documents whose labels are held out to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())
