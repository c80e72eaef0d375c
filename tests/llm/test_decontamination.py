"""Test benchmark decontamination against a brute-force sliding-window search."""

import random
import re

import pytest

from tallyworks.llm import queries
from tallyworks.llm.decontamination import drop_contaminated, find_contamination
from tallyworks.plans.definitions import load_sql_definition
from tallyworks.sources.literal import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_tuples


def make_benchmark(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "item_id long, text string")
    )


def tokenize_words(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_result(doc_id, text, items, size):
    doc_words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item))
        for item_id, item in items
        if tokenize_words(item)
    ):
        ngrams = {
            item_words[i : i + size] for i in range(max(len(item_words) - size + 1, 1))
        }
        length = min(size, len(item_words))
        for start in (
            i for i in range(len(doc_words)) if doc_words[i : i + length] in ngrams
        ):
            hit_positions |= set(range(start, start + length))
            matched_ids.add(item_id)
    return (
        doc_id,
        len(doc_words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
    )


def test_sample_contamination_matches_sql_definition(spark, sample_dir):
    result_df = queries.document_contamination(spark, sample_dir)
    definition = load_sql_definition("document_contamination", [queries.SQL_FOLDER])
    rows = result_df.collect()
    assert any(row.contaminated for row in rows)
    assert_matches_sql(result_df.columns, rows, definition, sample_dir)


@pytest.mark.parametrize(
    ("window", "sieve_bits"), [(10, 1 << 20), (10, 64), (3, 1 << 12)]
)
def test_hits_match_brute_force_regardless_of_prefilter_saturation(
    large, window, sieve_bits
):
    rng = random.Random(14)

    def make_noise_text(word_count):
        return "".join(
            rng.choice("aAbé") + rng.choice([" ", ", ", "\n_"])
            for _ in range(word_count)
        )

    passage = random_text(rng, 14)
    items = [
        (item_id, make_noise_text(size))
        for item_id, size in enumerate([4, 5, 6, 9, 10, 11, 25] * 2)
    ]
    items += [
        (20, "Rare"),
        (21, "two words"),
        (22, None),
        (23, "?!"),
        (None, "nameless item"),
    ]
    items += [(9, passage), (100, passage), (100, passage)]
    halves = passage.split()[:7], passage.split()[7:]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, halves),
        "rare",
        "two",
        "words",
        "a nameless item",
    ]
    texts += ["É É É É"]
    texts += [make_noise_text(rng.randrange(150)) for _ in range(120)] + [
        f"{passage.upper()}. " * 2000
    ]
    rows = [*enumerate(texts), *[(None, f"see {passage}")] * 60]

    result_df = find_contamination(
        make_documents(large, rows), make_benchmark(large, items), window, sieve_bits
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        [reference_result(*row, items, window) for row in rows],
    )


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(large):
    clean_rows = [(1, "fine"), (1, "fine"), (None, "fine"), (2, None), (None, None)]
    docs_df = make_documents(
        large, [*clean_rows, (1, "a Leaked, answer"), (None, "leaked answer")]
    )
    result_df = drop_contaminated(
        docs_df, make_benchmark(large, [(1, "leaked answer")])
    )
    assert result_df.columns == docs_df.columns
    assert_same_rows(result_df, make_documents(large, clean_rows))


def test_empty_tables(spark):
    result_df = find_contamination(
        make_documents(spark, [(1, "some words")]), make_benchmark(spark, [])
    )
    assert collect_tuples(result_df, "n_words", "n_hit", "hits", "item_ids") == [
        (2, 0, [], [])
    ]
    assert (
        collect_tuples(
            find_contamination(
                make_documents(spark, []), make_benchmark(spark, [(1, "a")])
            )
        )
        == []
    )
