import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keepwell.llm.arrays import lengths_to_offsets
from keepwell.llm.decontamination import find_contamination
from keepwell.llm.edit_search import PassageIndex, substring_edit_distance
from tests.builders import make_df
from tests.llm.texts import EDGE_CASE_TEXTS, column, documents, generate_text

# Synthetic benchmark questions.
QUESTION = (
    "Which river flows through the old town of Großhausen, and where does it end?"
)
REPETITIVE_PASSAGE = "abcdefghij" * 2 + "klmnopqrst"


def reference_edit_distance(passage, text):
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(text, num_edits, rng):
    characters = list(text)
    for _ in range(num_edits):
        position = rng.randrange(len(characters) + 1)
        characters[position : position + rng.randint(0, 1)] = rng.choice(
            ["", "a", "b", "â"]
        )
    return "".join(characters)


@settings(deadline=None)
@given(st.text("abé", min_size=1, max_size=150), st.text("abcé", max_size=150))
def test_bit_parallel_edit_distance_matches_reference(passage, text):
    assert substring_edit_distance(passage, text) == reference_edit_distance(
        passage, text
    )


@pytest.mark.parametrize("percent", [0, 1, 10, 30])
def test_index_search_matches_brute_force(percent):
    rng = random.Random(percent)
    passages = [
        "".join(rng.choices("abcd ", k=length))
        for length in (5, 20, 63, 64, 65, 130, 260)
    ]
    passages += [passages[-1][:100], "ab" * 40, "a" * 70 + "bcd" + "a" * 30]
    budgets = [len(passage) * percent // 100 for passage in passages]
    texts = [
        "x" * rng.randint(0, 2)
        + apply_random_edits(passage, rng.randint(0, 2 * budget + 1), rng)
        for passage, budget in zip(passages, budgets)
        for _ in range(25)
    ] + [passages[5][:65], passages[5][65:]]
    pairs = product(enumerate(texts), enumerate(passages))
    distances = [
        (row, passage_id, substring_edit_distance(passage, text))
        for (row, text), (passage_id, passage) in pairs
    ]
    matches = PassageIndex(passages, budgets).search(
        "".join(texts), lengths_to_offsets(np.array(list(map(len, texts))))
    )
    assert list(matches) == [
        match for match in distances if match[2] <= budgets[match[1]]
    ]


def test_repetitive_passage_and_text_do_not_duplicate_matches():
    passage, text = "ab" * 2_000 + "c", "ab" * 20_000
    index = PassageIndex([passage], [400])
    assert index.use_counts.max() == 2
    assert list(index.search(text, np.array([0, len(text)]))) == [(0, 0, 1)]


@pytest.mark.parametrize(
    "block_characters", [10**6, 60], ids=["one block", "several blocks"]
)
def test_detects_contamination_despite_case_punctuation_and_edits(
    spark, block_characters
):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, REPETITIVE_PASSAGE),
        (3, None),
        (4, "the same"),
        (5, "?!"),
    ]
    texts = [
        f"{generate_text(1, 20_000)} {QUESTION.upper().replace(' ', '!!\n')}",
        f"{QUESTION.replace('flows', 'runs')} {REPETITIVE_PASSAGE}",
        "abXdefghijabcXefghijklmnXpqrst",
        "abXdefghijabcXefghijklmnXpqXst",
        QUESTION[:40],
    ]
    docs = documents(spark, [*texts, *EDGE_CASE_TEXTS], ["matches", "contaminated"])
    result = find_contamination(
        docs,
        make_df(spark, "item_id int, text string", items),
        block_characters=block_characters,
    )
    rows = result.toArrow().sort_by("doc_id")
    matches = [
        [tuple(match.values()) for match in doc_matches]
        for doc_matches in rows["matches"].to_pylist()
    ]
    assert matches[:3] == [[(1, 0, 75)], [(None, 0, 30), (1, 4, 75)], [(None, 3, 30)]]
    assert rows["contaminated"].to_pylist() == [True] * 3 + [False] * (
        2 + len(EDGE_CASE_TEXTS)
    )


def test_handles_empty_benchmark_or_corpus(spark):
    benchmark = make_df(spark, "item_id int, text string", [(1, QUESTION)])
    assert column(
        find_contamination(documents(spark, [QUESTION]), benchmark.limit(0)),
        "contaminated",
    ) == [False]
    assert find_contamination(documents(spark, []), benchmark).collect() == []
