import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm.bpe import (
    DEFAULT_TOKENIZER_FILE,
    BpeCodec,
    decoded,
    encode_text,
    with_tokens,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words

TOKENIZER_BYTES = Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE).read_bytes()
CODEC = BpeCodec(TOKENIZER_BYTES)
LIBRARY = Tokenizer.from_buffer(TOKENIZER_BYTES)
EDGE_CASE_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "'s",
        "'LL",
        "it's",
        "aaaa",
        "12",
        "...",
        "ΟΔΟΣ",
        "İ",
    ),
    *("é", "́", "J̌", "한", "하", "😀", " ", "\n", "\x1c", "\x85", " ", " ", "\x00"),
]


@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6), max_size=10
        ).map("".join),
        max_size=5,
    )
)
@settings(deadline=None, max_examples=400)
def test_encode_and_decode_match_reference_tokenizer(texts):
    expected = [LIBRARY.encode(text, add_special_tokens=False).ids for text in texts]
    ids = CODEC.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert CODEC.decode(ids).to_pylist() == [
        LIBRARY.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]


def test_latin_character_encoding_matches_reference_tokenizer():
    texts = [
        " _ a_b A_ a._ _', _'s __'_1._ É_".replace("_", char)
        for char in map(chr, range(0x400))
    ]
    expected = [LIBRARY.encode(text, add_special_tokens=False).ids for text in texts]
    assert CODEC.encode(pa.array(texts)).to_pylist() == expected


def test_encodes_and_decodes_edge_case_and_long_texts_on_spark(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(random_words(rng, 50_000)),
        "".join(random_words(rng, 10_000)),
        "a" * 20_001,
    ]
    codec = BpeCodec.load(spark)
    docs = documents(spark, [(None, text) for text in texts])
    round_trip = decoded(spark, codec, encode_text(spark, codec, "text"))
    rows = with_tokens(docs, codec).select("text", "tokens.*", round_trip).collect()
    assert len(rows) == len(texts)
    for text, ids, one_pass_text, two_pass_text in rows:
        assert ids == LIBRARY.encode(text or "", add_special_tokens=False).ids
        assert (
            one_pass_text
            == two_pass_text
            == LIBRARY.decode(ids, skip_special_tokens=False)
        )
    assert with_tokens(docs.limit(0), codec).collect() == []


def test_special_tokens_are_encoded_as_plain_text_when_disabled():
    ids = (
        BpeCodec(TOKENIZER_BYTES, special_tokens=False)
        .encode(pa.array(["a<|endoftext|>"]))[0]
        .as_py()
    )
    assert len(ids) > 2 and not set(ids) & set(CODEC.special_ids.values())


def test_decoding_skips_null_and_unknown_ids():
    assert CODEC.decode(
        pa.array([[0, -1, None, 10**6, 1], None], pa.list_(pa.int32()))
    ).to_pylist() == ['! "', ""]


def test_rejects_tokenizer_without_end_of_word_suffix():
    tokenizer_config = json.loads(TOKENIZER_BYTES)
    tokenizer_config["model"]["end_of_word_suffix"] = None
    with pytest.raises(ValueError, match="word ends"):
        BpeCodec(json.dumps(tokenizer_config).encode())
