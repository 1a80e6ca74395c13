from __future__ import annotations

import hashlib
import random
import struct

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from signalwatch.llm import queries
from signalwatch.llm.bpe import (
    ChunkingSettings,
    find_chunk_boundaries,
    decode_documents,
    encode_documents,
    encode_shared_chunks,
)
from signalwatch.llm.codec import Codec
from signalwatch.llm.settings import WORD_TOKENIZER
from signalwatch.llm.vocabulary import read_vocabulary, tokenizer_path
from signalwatch.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
)

TINY_CHUNKS = ChunkingSettings(spacing=24, min_bytes=20)
EDGE_CASE_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "it's",
        "'ll",
        "é",
        "́",
        "İ",
    ),
    *(
        "ΟΔΟΣ",
        " ",
        " ",
        "\u0085",
        "\x1c",
        "\n",
        "\r\n",
        "  ",
        "1234",
        "...",
        "🙂",
        "한글",
    ),
]


def assert_matches_reference_tokenizer(spark, path, texts, **options):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    actual = collect_by_id(
        encode_documents(
            make_documents(spark, texts), path, with_decoded=True, **options
        )
    )
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert actual[doc_id][1:] == (len(ids), ids, tokenizer.decode(ids, False)), text


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_round_trip_matches_reference_regardless_of_chunk_boundaries(spark, name):
    rng = random.Random(14)
    fragments = [*EDGE_CASE_FRAGMENTS, *random_words(rng, 30), *[" "] * 40]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(600))) for _ in range(120)]
    texts += [a[: len(a) // 2] + b for a, b in zip(texts, texts[1:30])]
    texts += [
        *EDGE_CASE_TEXTS,
        "".join(random_words(rng, 2000)),
        " ".join(random_words(rng, 40_000)),
    ]
    options = {"splits_at_spaces": True, "chunking": TINY_CHUNKS}
    assert_matches_reference_tokenizer(spark, tokenizer_path(name), texts, **options)


def test_chunked_encoding_handles_merges_across_word_boundaries(spark, tmp_path):
    # Synthetic vocabulary with no pre-tokenizer and a truncation setting that must be ignored.
    merges = [
        ("a", " "),
        ("a ", "b"),
        ("b", " "),
        ("a b", " "),
        ("a b ", "a b "),
        ("b ", "b "),
    ]
    tokens = ["a", "b", " ", *map("".join, merges)]
    tokenizer = Tokenizer(BPE({token: n for n, token in enumerate(tokens)}, merges))
    tokenizer.enable_truncation(8)
    tokenizer.save(str(tmp_path / "across.json"))
    rng = random.Random(15)
    texts = [" ".join(rng.choices(["a", "b", "a b", "ab"], k=400)) for _ in range(60)]
    assert_matches_reference_tokenizer(
        spark, str(tmp_path / "across.json"), texts, chunking=TINY_CHUNKS
    )


def test_chunk_boundaries_are_shift_invariant():
    passage = " ".join(random_words(random.Random(16), 3000)).encode()

    def get_relative_boundaries(prefix: bytes) -> set[int]:
        boundaries = find_chunk_boundaries(
            prefix + passage, np.array([0, len(prefix + passage)]), ChunkingSettings()
        )
        return {
            offset - len(prefix) for offset in boundaries if offset > len(prefix) + 200
        }

    assert len(get_relative_boundaries(b"")) > 20 and get_relative_boundaries(
        b""
    ) == get_relative_boundaries(b"something else first ")


def test_pre_encodes_only_shared_chunks_within_byte_limit(spark):
    rng = random.Random(17)
    common, rare = (" ".join(random_words(rng, 1000)) for _ in range(2))
    texts = [
        " ".join(random_words(rng, 300)) + passage
        for passage in [common] * 9 + [rare] * 2
    ]
    codec = Codec(read_vocabulary(spark, tokenizer_path(WORD_TOKENIZER)))
    docs_df = make_documents(spark, texts)
    chunking = ChunkingSettings(shared_bytes=10_000)
    shared_chunks = encode_shared_chunks(
        docs_df, spark.sparkContext.broadcast(codec), chunking
    )
    assert all(chunk in common.encode() for chunk in shared_chunks)
    assert len(common) / 2 < sum(map(len, shared_chunks)) <= 10_000


def test_handles_nulls_empty_input_and_invalid_token_ids(spark):
    path = tokenizer_path(WORD_TOKENIZER)
    docs_df = make_documents(spark, ["a", "a", None], [None, None, 1]).withColumn(
        "size", F.lit("mine")
    )
    assert encode_documents(docs_df, path).collect() == [(None, 1, [320])] * 2 + [
        (1, 0, [])
    ]
    assert encode_documents(make_documents(spark, []), path).collect() == []
    tokens_df = create_small_table(
        spark, zip([[320, None, -1, 10**6, 49407], [], None]), "token_ids array<int>"
    )
    decoded = [row.decoded for row in decode_documents(tokens_df, path).collect()]
    assert decoded == ["a</w> <|endoftext|>", "", ""]


def test_round_trip_query_digests_match_reference_tokenizer(spark, sample_tables):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    actual = collect_by_id(queries.token_round_trip(spark, sample_tables))
    docs = pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    encodings = tokenizer.encode_batch(
        [doc["text"] for doc in docs], add_special_tokens=False
    )
    for doc, ids in zip(docs, (encoding.ids for encoding in encodings)):
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        assert actual[doc["doc_id"]][1:] == (len(ids), *digests)
