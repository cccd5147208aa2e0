import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.tasks import batch_slices
from ledgerloom.llm.words import TokenizedTexts, first_positions
from tests.llm.corpora import words_of

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab é\t\n\x0b\x0c\r\x00\x1c\x85 😀", max_size=30), max_size=8
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_words_and_byte_spans_match_regex_tokenizer(texts):
    tokenized = TokenizedTexts(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert tokenized.vocabulary.take(tokenized.codes).to_pylist() == expected
    assert tokenized.counts.tolist() == [len(words_of(text)) for text in texts]
    spans = zip(tokenized.text_numbers, *tokenized.byte_spans())
    assert [
        texts[index].encode()[start:stop].decode() for index, start, stop in spans
    ] == expected


@given(TEXTS_STRATEGY, TEXTS_STRATEGY)
@settings(deadline=None)
def test_window_hashes_match_across_batches_iff_windows_are_equal(
    first_batch, second_batch
):
    pairs = set()
    for texts in (first_batch, second_batch):
        tokenized = TokenizedTexts(pa.array(texts, pa.string()))
        windows = [
            window for words in map(words_of, texts) for window in zip(words, words[1:])
        ]
        pairs |= set(
            zip(
                windows,
                tokenized.window_hashes(tokenized.window_starts(2), 2).tolist(),
                strict=True,
            )
        )
    assert (
        len(pairs)
        == len({window for window, _ in pairs})
        == len({window_hash for _, window_hash in pairs})
    )


def test_first_positions():
    assert first_positions(np.array([7, 3, 7, 9, 3])).tolist() == [0, 1, 0, 3, 1]


def test_batches_cover_every_text_once():
    texts = pa.array(["aaaa", None, "bb", "c" * 50, "d"])
    assert [texts[batch].to_pylist() for batch in batch_slices(texts, 5)] == [
        ["aaaa", None, "bb"],
        ["c" * 50],
        ["d"],
    ]
