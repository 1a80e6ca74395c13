"""Convert between batches of texts and packed token ids using a ``tokenizers`` definition."""

from __future__ import annotations

import os
from array import array
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from signalwatch.llm import arrays
from signalwatch.llm.word_memory import WordCache

# Ids are packed as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# ASCII whitespace and control characters, plus the UTF-8 lead bytes of non-ASCII whitespace.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
_TEXTS_PER_CALL = 4096
_WORDS_PER_TEXT = 64


class Codec:
    """Tokenizer wrapper that never truncates, pads, or adds or skips special tokens.

    Set ``splits_at_spaces`` only if a space-prefixed word is tokenized independently of the
    preceding text, as with a word-splitting pre-tokenizer. The codec then caches token ids per
    word, which makes encoding several times faster.
    """

    def __init__(self, definition: str, splits_at_spaces: bool = False):
        self.definition = definition
        self.splits_at_spaces = splits_at_spaces

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each UTF-8 text."""
        if not self.splits_at_spaces:
            return self._tokenize(texts)
        data = b"".join(texts)
        offsets = arrays.counts_to_offsets(np.fromiter(map(len, texts), np.int64))
        is_boundary = self.word_breaks(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.binary_array(data, boundaries).dictionary_encode()
        cached_ids = self._memory.recall(words.dictionary, self._encode_words)
        ids, word_offsets = arrays.to_bytes_and_offsets(cached_ids.take(words.indices))
        text_offsets = word_offsets[np.searchsorted(boundaries, offsets)]
        return arrays.as_list(arrays.binary_array(ids, text_offsets))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids, skipping null and unknown ids. Null lists count as empty."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        offsets = arrays.counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if not is_known.all():
            flat_ids, offsets = (
                flat_ids[is_known],
                arrays.counts_to_offsets(is_known)[offsets],
            )
        if self._tokenizer.decoder is None:
            return pc.binary_join(
                arrays.list_array(self._tokens.take(flat_ids), offsets), " "
            )
        id_lists = [part.tolist() for part in np.split(flat_ids, offsets[1:-1])]
        return pa.array(
            self._tokenizer.decode_batch(id_lists, skip_special_tokens=False),
            pa.string(),
        )

    def word_breaks(self, data: bytes) -> np.ndarray:
        """Return a mask of length ``len(data) + 1`` marking each space before a regular word."""
        is_break = np.frombuffer(data + b"\0", np.uint8) == ord(" ")
        is_break[:-1] &= np.frombuffer(data.translate(self._opens_word) + b"\0", bool)[
            1:
        ]
        return is_break

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of each word, concatenating words to amortize per-call overhead."""
        data, offsets = arrays.to_bytes_and_offsets(words)
        is_chunk_start = ~self.word_breaks(data)[offsets]
        is_chunk_start[:-1] |= np.diff(offsets) < 2
        is_chunk_start[::_WORDS_PER_TEXT] = True
        chunk_starts = np.flatnonzero(is_chunk_start)
        ids = array("I")
        relative_ends = array("q")
        token_counts = array("q")
        for start, stop in pairwise(offsets[chunk_starts].tolist()):
            encoding = self._tokenizer.encode(
                data[start:stop].decode(), add_special_tokens=False
            )
            ids.fromlist(encoding.ids)
            relative_ends.fromlist([stop for _, stop in encoding.offsets])
            token_counts.append(len(encoding))
        # Assign each token to the word it ends in. Token offsets are in code points, not bytes.
        word_starts = arrays.counts_to_offsets(
            np.frombuffer(data, np.uint8) & 0xC0 != 0x80
        )[offsets]
        token_ends = np.maximum(relative_ends, 1) + word_starts[
            chunk_starts[:-1]
        ].repeat(token_counts)
        id_offsets = np.searchsorted(token_ends, word_starts, "right")
        return arrays.binary_array(ids.tobytes(), id_offsets * ID_TYPE.itemsize)

    def _tokenize(self, texts: list[bytes]) -> list[bytes]:
        packed = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = [text.decode() for text in texts[start : start + _TEXTS_PER_CALL]]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            packed += [array("I", encoding.ids).tobytes() for encoding in encodings]
        return packed

    @cached_property
    def _memory(self) -> WordCache:
        return WordCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokens(self) -> pa.Array:
        ids = range(max(self._tokenizer.get_vocab().values()) + 1)
        return pa.array(
            [self._tokenizer.id_to_token(token_id) or "" for token_id in ids]
        )

    @cached_property
    def _opens_word(self) -> bytes:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        added_lead_bytes = {token.content.encode()[0] for token in added_tokens}
        return bytes(
            byte not in _WHITESPACE_LEAD_BYTES and byte not in added_lead_bytes
            for byte in range(256)
        )
