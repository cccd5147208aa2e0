import random
import re

from ledgerloom.llm import decontamination
from ledgerloom.llm.decontamination import (
    drop_contaminated,
    with_contamination,
    word_count,
)
from tests.building import column, make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, ascii_lower, documents, random_words

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(text, items):
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        width = min(len(item), 13)
        ngrams = {
            tuple(item[pos : pos + width]) for pos in range(len(item) - width + 1)
        } - {()}
        for pos in range(len(words) - width + 1):
            if tuple(words[pos : pos + width]) in ngrams:
                hit_positions.update(range(pos, pos + width))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(item_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def assert_matches_brute_force(spark, texts, items):
    docs = documents(
        spark, [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]
    )
    result = with_contamination(docs, make_df(spark, ITEMS_SCHEMA, items))
    assert result.columns == [*docs.columns, "contamination"]
    rows = result.select("text", word_count("text"), "contamination.*").collect()
    assert len(rows) == len(texts) + 3
    for text, n_words, n_hit, spans, item_ids, contaminated in rows:
        hit_positions = [pos for start, stop in spans for pos in range(start, stop)]
        assert (
            n_words,
            n_hit,
            hit_positions,
            item_ids,
            contaminated,
        ) == brute_force_contamination(text, items)


def test_finds_all_shared_ngrams_for_items_of_any_length(spark):
    rng = random.Random(5)
    items = [random_words(rng, length) for length in (*range(1, 16), 30, 60, 60)]
    items += [items[-1][:30] + random_words(rng, 10), ["ha"] * 20]
    texts = [" ".join(random_words(rng, 10_000) + items[-3]), "ha " * 100]
    for item in items * 6:
        start = rng.choice((0, rng.randrange(len(item))))
        excerpt = rng.choice((" ", ", ", "\n")).join(
            item[start : start + rng.choice((12, 13, 14, 60))]
        )
        texts.append(
            f"{' '.join(random_words(rng, rng.choice((0, 3, 300))))} {rng.choice((excerpt, excerpt.upper()))}"
        )
    items = [
        *enumerate(map(" ".join, items)),
        (90, None),
        (91, "?!"),
        (92, "É É"),
        (None, "One"),
        (0, "x"),
        (0, "x"),
    ]
    assert_matches_brute_force(spark, texts + EDGE_CASE_TEXTS, items)


def test_handles_tied_hashes_without_broadcast_joins(spark, huge):
    rng = random.Random(6)
    texts = [
        " ".join(rng.choices("ab", (5, 1), k=rng.randint(10, 60))) for _ in range(60)
    ]
    assert_matches_brute_force(spark, texts[5:], list(enumerate(texts[:5])))


def test_shared_prefix_does_not_cause_join_explosion(spark, monkeypatch):
    joins, fan_out = [], decontamination.fan_out

    def fan_out_spy(df, *args, **kwargs):
        joins.append((df, fan_out(df, *args, **kwargs)))
        return joins[-1][1]

    monkeypatch.setattr(decontamination, "fan_out", fan_out_spy)
    prefix = "which of the following statements about the text is most nearly true"
    items = [(item_id, f"{prefix} item{item_id} or not") for item_id in range(1000)]
    docs = documents(
        spark,
        [
            *((doc_id, f"{prefix} page{doc_id} or not") for doc_id in range(1, 1000)),
            items[0],
        ],
    )
    matched_df = with_contamination(docs, make_df(spark, ITEMS_SCHEMA, items)).filter(
        "contamination.n_hit > 0"
    )
    assert [
        (row.doc_id, row.contamination.item_ids) for row in matched_df.collect()
    ] == [(0, [0])]
    ((candidates_df, joined_df),) = joins
    assert 500 < candidates_df.count() <= 3 * 1000 and joined_df.count() == 3


def test_drops_documents_with_at_least_five_percent_contamination(spark):
    item = " ".join("abcdefghijklm")
    docs = documents(
        spark, [(1, item + " z" * 247), (2, item + " z" * 248), (3, None), (None, item)]
    )
    clean_df = drop_contaminated(docs, make_df(spark, ITEMS_SCHEMA, [(1, item)]))
    assert clean_df.columns == docs.columns
    assert column(clean_df, "doc_id", "doc_id") == [2, 3]


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "a b")]), make_df(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )
    assert (
        with_contamination(
            documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a b")])
        ).count()
        == 0
    )
