"""Check the reports' digest columns against hand-computed results for synthetic documents."""

from hashlib import sha256

from ledgerloom.llm import queries
from tests.llm.test_bpe import LIBRARY
from tests.llm.test_pipeline import write_source_tables


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_bpe_report_hashes_token_ids_and_decoded_text(spark, tmp_path):
    texts = ["A photo of 2 cats, naïve!", "one<|endoftext|>two", "", None]
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
        decoded = LIBRARY.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(token_ids),
                digest(" ".join(map(str, token_ids))),
                digest(decoded),
            )
        )
    assert (
        sorted(
            queries.bpe_round_trip(
                spark, write_source_tables(tmp_path, documents=enumerate(texts))
            ).collect()
        )
        == expected
    )


def test_passage_removal_report_hashes_retained_words(spark, tmp_path):
    passage = " ".join(f"é{i}" for i in range(20))
    data_dir = write_source_tables(
        tmp_path,
        documents=enumerate(
            [passage, f" Before\t{passage}\n\nafter  it ", passage, None]
        ),
    )
    assert sorted(queries.repeated_passage_removal(spark, data_dir).collect()) == [
        (0, 20, 0, digest(passage)),
        (1, 23, 20, digest("Before after it")),
        (2, 20, 20, digest("")),
        (3, 0, 0, digest("")),
    ]


def test_contamination_report_sorts_item_ids_lexicographically(spark, tmp_path):
    items = [(9, "red fox"), (10, "Lazy, dog!"), (11, "absent words")]
    data_dir = write_source_tables(
        tmp_path,
        documents=enumerate(["the RED fox and the lazy dog", "red dog", None]),
        benchmark=items,
    )
    assert sorted(queries.benchmark_contamination(spark, data_dir).collect()) == [
        (0, 7, 4, 2, digest("10,9"), True),
        (1, 2, 0, 0, digest(""), False),
        (2, 0, 0, 0, digest(""), False),
    ]
