from __future__ import annotations

import random
from unittest.mock import Mock

import pyarrow as pa

from signalwatch.llm.codec import Codec
from signalwatch.llm.settings import WORD_TOKENIZER
from signalwatch.llm.vocabulary import read_vocabulary, tokenizer_path
from signalwatch.llm.word_memory import WordCache


def test_full_cache_stays_correct_and_retains_new_frequent_word():
    cache = WordCache(capacity=12_000)
    rng = random.Random(3)
    cache_misses = []

    def reverse(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array([word[::-1] for word in words.to_pylist()], pa.large_binary())

    for batch_no in range(200):
        words = [b"%d" % number for number in rng.sample(range(5000), 50)]
        words += [b"common"] * (batch_no >= 100) + [b"long" * 5000] * (batch_no == 50)
        actual = cache.recall(pa.array(words, pa.large_binary()), reverse)
        assert actual.to_pylist() == [word[::-1] for word in words]
    assert cache_misses.count(b"common") < 10


def test_uncached_words_are_tokenized_in_batches(spark):
    definition = read_vocabulary(spark, tokenizer_path(WORD_TOKENIZER))
    texts = [
        " ".join(f"wörd{number}" for number in range(640)).encode(),
        b" ",
        b"end",
        b"",
    ]
    codec = Codec(definition, splits_at_spaces=True)
    codec._tokenizer = Mock(wraps=codec._tokenizer)
    assert codec.encode(texts) == codec.encode(texts) == Codec(definition).encode(texts)
    assert 0 < codec._tokenizer.encode.call_count < 20
    assert codec.encode([]) == [] and codec.encode([b""]) == [b""]
