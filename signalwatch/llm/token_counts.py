"""Token counts per field or section, computed from the token offsets of the full text.

Encoding sections separately gives wrong counts, because tokens can cross section boundaries.
Instead, each text is encoded once. Token spans are matched to section spans by a sorted interval
join within the same task, so tokens are never exploded into rows and no shuffle is needed.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from enum import Enum
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalwatch.llm import arrays
from signalwatch.llm.frames import map_text_blocks
from signalwatch.llm.vocabulary import read_vocabulary

# Pre-tokenization pattern for GPT-2-style byte-level BPE. The second line consumes long whitespace
# runs in chunks, which keeps the regex engine's stack small without changing the matches.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{1024}(?=\s\s))*\s+(?!\S)|\s+"
)

_SECTIONS_SCHEMA = "array<struct<section: string, start: bigint, stop: bigint>>"
_COUNTS_SCHEMA = """doc_id long, section string, start long, stop long,
             n_tokens double, n_crossing long, doc_tokens long"""


class BoundaryRule(Enum):
    """How to attribute a token that crosses a section boundary."""

    FIRST = "the section that holds its first character"
    LAST = "the section that holds its last character"
    SHARED = "each section, by the share of the token's bytes that lie in it"


def count_tokens(
    docs: DataFrame,
    sections: Column | str,
    ranks_path: str,
    rule: BoundaryRule = BoundaryRule.LAST,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Count the tokens in each section of each ``text``, using a ``.tiktoken`` rank file.

    ``sections`` is an array of (name, start, stop) in zero-based code points. Returns one row per
    section: ``doc_id``, ``section``, ``start``, ``stop``, ``n_tokens``, ``n_crossing`` (tokens
    partly outside the section) and ``doc_tokens``. Under every rule, sections that partition a text
    sum to its ``doc_tokens``. By default, a word's leading space counts toward the word's section.

    Sections may overlap or leave gaps. Spans are clipped to the text; a null start or stop means
    the start or end of the text, and a reversed span is empty. A document without sections gets one
    unnamed section covering its whole text. Null text is treated as empty, and special tokens as
    ordinary text. Rows are counted independently regardless of id, and other columns are ignored.
    Empty input gives empty output.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(
        _Encoder(read_vocabulary(spark, ranks_path), pattern)
    )
    sections_col = (F.col(sections) if isinstance(sections, str) else sections).cast(
        _SECTIONS_SCHEMA
    )
    sections_col = F.when(F.size(sections_col) > 0, sections_col).otherwise(
        F.array(F.lit(None))
    )
    input_df = docs.select(
        F.col("doc_id").cast("long"), "text", sections_col.alias("sections")
    )
    return map_text_blocks(
        input_df,
        lambda block: _count_block_tokens(block, encoder.value, rule),
        _COUNTS_SCHEMA,
    )


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n\n"
) -> DataFrame:
    """Concatenate the fields into ``text``, and record their spans in ``sections``.

    Each separator belongs to the preceding field. Null fields are treated as empty.
    """
    parts = [F.coalesce(name, F.lit("")) for name in fields]
    parts[:-1] = [F.concat(part, F.lit(separator)) for part in parts[:-1]]
    boundaries = list(accumulate(map(F.length, parts), initial=F.lit(0)))
    return df.withColumns(
        {
            "sections": _sections_from_boundaries(fields, boundaries),
            "text": F.concat(*parts),
        }
    )


def split_prose_sections(text: Column | str) -> Column:
    """Split prose into sections: the ``lead`` sentence, the ``body`` and the ``closing`` line."""
    text = F.coalesce(text, F.lit(""))
    length = F.length(text)
    lead_stop = F.length(F.regexp_extract(text, r"(?s)^.*?(?:[.!?]\s+|\n\s*|\z)", 0))
    last_line_start = length - F.length(F.substring_index(text, "\n", -1))
    closing_start = F.when(last_line_start >= lead_stop, last_line_start).otherwise(
        length
    )
    return _sections_from_boundaries(
        ("lead", "body", "closing"), [F.lit(0), lead_stop, closing_start, length]
    )


def _sections_from_boundaries(
    names: Sequence[str], boundaries: Sequence[Column]
) -> Column:
    return F.array(
        *(
            F.struct(
                F.lit(name).alias("section"), start.alias("start"), stop.alias("stop")
            )
            for name, (start, stop) in zip(names, pairwise(boundaries))
        )
    )


class _Encoder:
    """A byte-level BPE encoder. Tokens partition the text, so offsets follow from their lengths."""

    def __init__(self, rank_lines: str, pattern: str):
        self.rank_lines = rank_lines
        self.pattern = pattern

    def token_edges(self, texts: pa.Array) -> np.ndarray:
        """Return each token's byte offset in the concatenated texts, followed by the end offset."""
        encoding, lengths = self._loaded
        texts = arrays.as_list(texts.fill_null(""))
        token_ids = [
            encoding.encode_to_numpy(text, disallowed_special=()) for text in texts
        ]
        return arrays.counts_to_offsets(lengths[np.concatenate(token_ids)])

    @cached_property
    def _loaded(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        lines = map(str.split, self.rank_lines.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        lengths = np.zeros(max(ranks.values()) + 1, np.int32)
        lengths[list(ranks.values())] = list(map(len, ranks))
        options = {
            "pat_str": self.pattern,
            "mergeable_ranks": ranks,
            "special_tokens": {},
        }
        return tiktoken.Encoding("ranks", **options), lengths


def _count_block_tokens(
    block: pa.RecordBatch, encoder: _Encoder, rule: BoundaryRule
) -> list:
    data, offsets = arrays.to_bytes_and_offsets(block["text"])
    token_offsets = encoder.token_edges(block["text"])
    char_starts = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80)
    first_char = np.searchsorted(char_starts, offsets)

    doc_idx = arrays.counts_to_parent_indices(
        block["sections"].value_lengths().to_numpy()
    )
    name, start, stop = block["sections"].flatten().flatten()
    n_chars = np.diff(first_char)[doc_idx]
    start = np.clip(start.fill_null(0).to_numpy(), 0, n_chars)
    stop = np.clip(stop.fill_null(len(data)).to_numpy(), start, n_chars)
    spans = char_starts[first_char[doc_idx] + np.stack([start, stop])]

    # Count the tokens that start before each boundary, and those that end at or before it.
    n_started = np.searchsorted(token_offsets, spans)
    n_ended = np.searchsorted(token_offsets, spans, "right") - 1
    if rule is BoundaryRule.SHARED:
        fraction_before = (spans - token_offsets[n_ended]) / np.maximum(
            token_offsets[n_started] - token_offsets[n_ended], 1
        )
        n_tokens = n_ended[1] - n_ended[0] + fraction_before[1] - fraction_before[0]
    else:
        n_tokens = np.diff(
            n_started if rule is BoundaryRule.FIRST else n_ended, axis=0
        )[0].astype(float)
    n_overlapping = n_started[1] - n_ended[0]
    n_contained = np.maximum(n_ended[1] - n_started[0], 0)
    n_crossing = np.where(stop > start, n_overlapping - n_contained, 0)
    doc_tokens = np.diff(np.searchsorted(token_offsets, offsets))[doc_idx]
    return [
        block["doc_id"].take(doc_idx),
        name,
        start,
        stop,
        n_tokens,
        n_crossing,
        doc_tokens,
    ]
