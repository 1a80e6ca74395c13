"""BPE encoding and decoding, with a cache for chunks repeated across documents.

Texts are split by content-defined chunking: a rolling hash picks boundaries from nearby bytes only,
so a repeated passage yields the same chunks at any position. Spark counts chunks across the corpus
by hash and encodes the shared ones once. Each document is then assembled from its chunks' token
ids. A boundary may split a word, so a window around it is re-encoded and expanded until both ends
match the chunks' own ids. The result is identical to encoding each text without chunking.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalwatch.functions.scramble import GOLDEN_GAMMA
from signalwatch.llm import arrays
from signalwatch.llm.codec import ID_TYPE, Codec
from signalwatch.llm.frames import map_text_blocks, select_most_frequent
from signalwatch.llm.vocabulary import read_vocabulary
from signalwatch.runtime import ship_package

_ROLLING_HASH_BYTES = 16
_BYTES_PER_ENTRY = 100
_ENCODING_BLOCK_BYTES = 1 << 21
_BYTES_PER_ID = ID_TYPE.itemsize


@dataclass(frozen=True)
class ChunkingSettings:
    """Chunking and caching settings. None of them affects the token ids.

    Boundaries occur about every ``spacing`` bytes, skipping any candidate less than ``min_bytes``
    after the previous one. The most frequent chunks, up to ``shared_bytes`` of text, are encoded
    once for the corpus and broadcast. The rest are encoded once per block of documents, which is
    cheaper than a shuffle join with the documents.
    """

    spacing: int = 512
    min_bytes: int = 128
    shared_bytes: int = 16 << 20


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    splits_at_spaces: bool = False,
    chunking: ChunkingSettings = ChunkingSettings(),
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` and return ``doc_id``, ``n_tokens`` and ``token_ids``.

    Token ids are an ``array<int>``, or a binary of little-endian uint32 values if ``packed`` is
    set. ``with_decoded`` adds a ``decoded`` column with the round-tripped text. See :class:`Codec`
    for ``splits_at_spaces``.

    Each input row produces one output row regardless of its id, and other columns are ignored.
    Null text produces no tokens, text is never truncated, and empty input produces empty output.
    """
    spark = docs.sparkSession
    codec = _broadcast_codec(spark, tokenizer_path, splits_at_spaces)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    shared_cache = spark.sparkContext.broadcast(
        encode_shared_chunks(docs, codec, chunking)
    )

    def encode(block: pa.RecordBatch) -> list:
        data, offsets = _encode_block(
            block["text"], codec.value, shared_cache.value, chunking
        )
        token_ids = arrays.list_array(
            np.frombuffer(data, "<i4"), offsets // _BYTES_PER_ID
        )
        columns = [block["doc_id"], np.diff(offsets) // _BYTES_PER_ID]
        columns.append(arrays.binary_array(data, offsets) if packed else token_ids)
        return columns + ([codec.value.decode(token_ids)] if with_decoded else [])

    schema = (
        f"doc_id long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    )
    schema += ", decoded string" if with_decoded else ""
    return map_text_blocks(docs, encode, schema, _ENCODING_BLOCK_BYTES)


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str, ids_col: Column | str = "token_ids"
) -> DataFrame:
    """Decode an ``array<int>`` of token ids into a ``decoded`` column, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    codec = _broadcast_codec(encoded_df.sparkSession, tokenizer_path)

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return codec.value.decode(token_ids)

    return encoded_df.withColumn("decoded", decode(ids_col))


def _broadcast_codec(
    spark: SparkSession, path: str, splits_at_spaces: bool = False
) -> Broadcast:
    ship_package(spark)
    return spark.sparkContext.broadcast(
        Codec(read_vocabulary(spark, path), splits_at_spaces)
    )


def encode_shared_chunks(
    docs: DataFrame, codec: Broadcast, chunking: ChunkingSettings
) -> dict:
    """Map the UTF-8 bytes of the most frequent chunks, counted by hash, to packed token ids."""

    def split_into_chunks(block: pa.RecordBatch) -> list:
        data, offsets = arrays.to_bytes_and_offsets(block["text"])
        return [
            arrays.binary_array(data, find_chunk_boundaries(data, offsets, chunking))
        ]

    def encode(block: pa.RecordBatch) -> list:
        return [block["text"], codec.value.encode(arrays.as_list(block["text"]))]

    chunks_df = map_text_blocks(
        docs.select("text"), split_into_chunks, "text binary"
    ).withColumns({"digest": F.xxhash64("text"), "size": F.length("text")})
    duplicates_df = chunks_df.groupBy("digest", "size").count().filter("count > 1")
    frequent_df = select_most_frequent(
        duplicates_df, F.col("size") + _BYTES_PER_ENTRY, chunking.shared_bytes
    )
    texts_df = chunks_df.join(
        F.broadcast(frequent_df), ["digest", "size"], "left_semi"
    ).select("text")
    encoded = map_text_blocks(
        texts_df.distinct(), encode, "text binary, ids binary"
    ).toArrow()
    return dict(zip(arrays.as_list(encoded["text"]), arrays.as_list(encoded["ids"])))


def find_chunk_boundaries(
    data: bytes, offsets: np.ndarray, chunking: ChunkingSettings
) -> np.ndarray:
    """Return the start offsets of all texts and content-defined chunks, plus the end offset."""
    word_hashes = arrays.sliding_uint64(data)[:-8] * GOLDEN_GAMMA
    rolling_hashes = (word_hashes[:-8] + (word_hashes[8:] >> 7)) * GOLDEN_GAMMA
    cut_points = (
        np.flatnonzero(rolling_hashes <= ((1 << 64) - 1) // chunking.spacing)
        + _ROLLING_HASH_BYTES
    )
    cut_points = cut_points[
        np.frombuffer(data + b" ", np.uint8)[cut_points] & 0xC0 != 0x80
    ]
    candidates = np.union1d(cut_points, offsets)
    boundaries = candidates[1:][
        np.diff(candidates) >= max(chunking.min_bytes, _ROLLING_HASH_BYTES)
    ]
    remaining_bytes = offsets[np.searchsorted(offsets, boundaries)] - boundaries
    return np.union1d(boundaries[remaining_bytes >= chunking.min_bytes], offsets)


def _encode_block(
    texts: pa.Array, codec: Codec, shared_cache: dict, chunking: ChunkingSettings
) -> tuple[bytes, np.ndarray]:
    """Encode texts into one buffer of packed token ids, and return it with each text's offsets."""
    data, offsets = arrays.to_bytes_and_offsets(texts)
    boundaries, local_cache = find_chunk_boundaries(data, offsets, chunking), {}
    word_breaks = np.concatenate(
        [[-1], np.flatnonzero(codec.word_breaks(data)), [len(data) + 1]]
    )
    while True:
        chunks = [data[start:stop] for start, stop in pairwise(boundaries.tolist())]
        uncached = [
            chunk
            for chunk in set(chunks).difference(local_cache)
            if chunk not in shared_cache
        ]
        local_cache.update(zip(uncached, codec.encode(uncached)))
        token_ids = [
            local_cache[chunk] if chunk in local_cache else shared_cache[chunk]
            for chunk in chunks
        ]
        interior_indices = np.flatnonzero(~np.isin(boundaries, offsets))
        token_ids, unresolved = _repair_chunk_boundaries(
            data, word_breaks, boundaries, interior_indices, token_ids, codec
        )
        if not unresolved:
            chunk_offsets = arrays.counts_to_offsets(
                np.fromiter(map(len, token_ids), np.int64)
            )
            return (
                b"".join(token_ids),
                chunk_offsets[np.searchsorted(boundaries, offsets)],
            )
        boundaries = np.delete(boundaries, unresolved)


def _repair_chunk_boundaries(
    data: bytes,
    word_breaks: np.ndarray,
    boundaries: np.ndarray,
    pending: np.ndarray,
    token_ids: list,
    codec: Codec,
) -> tuple[list[bytes], list[int]]:
    """Return repaired token ids per chunk, and indices of boundaries whose chunks must be merged.

    For each boundary index in ``pending``, a surrounding window aligned to word breaks is
    re-encoded. The boundary is resolved if each side alone encodes to the ids its chunk has there,
    and the full window starts and ends with the same ids as the two sides. Otherwise the window
    doubles, up to the midpoint of either chunk.
    """
    midpoints = (boundaries[:-1] + boundaries[1:]) // 2
    patches = [b""] * len(token_ids)
    head_trims = [0] * len(token_ids)
    tail_trims = [0] * len(token_ids)
    unresolved, radius = [], 2
    while len(pending):
        break_indices = np.searchsorted(word_breaks, boundaries[pending])
        starts = word_breaks.take(break_indices - radius, mode="clip")
        stops = word_breaks.take(break_indices + radius - 1, mode="clip")
        in_bounds = (starts >= midpoints[pending - 1]) & (stops <= midpoints[pending])
        unresolved += pending[~in_bounds].tolist()
        pending = pending[in_bounds]
        windows = zip(
            starts[in_bounds].tolist(),
            boundaries[pending].tolist(),
            stops[in_bounds].tolist(),
        )
        parts = [
            part for a, b, c in windows for part in (data[a:b], data[b:c], data[a:c])
        ]
        encoded, mismatched = codec.encode(parts), []
        for i, left, right, combined in zip(
            pending.tolist(), *(encoded[k::3] for k in range(3))
        ):
            sides_match = token_ids[i - 1].endswith(left) and token_ids[i].startswith(
                right
            )
            if (
                sides_match
                and combined[:_BYTES_PER_ID] == left[:_BYTES_PER_ID]
                and combined[-_BYTES_PER_ID:] == right[-_BYTES_PER_ID:]
            ):
                tail_trims[i - 1], patches[i], head_trims[i] = (
                    len(left),
                    combined,
                    len(right),
                )
            else:
                mismatched.append(i)
        pending = np.array(mismatched, np.int64)
        radius = 2 * radius
    edits = zip(patches, token_ids, head_trims, tail_trims)
    return [
        patch + ids[head : len(ids) - tail] for patch, ids, head, tail in edits
    ], unresolved
