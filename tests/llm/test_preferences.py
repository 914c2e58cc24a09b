from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from keepwell.llm.preferences import (
    ChatTemplate,
    format_preferences,
    pair_conversations,
)
from keepwell.llm.queries import BYTE_BPE
from keepwell.llm.vocabulary import TokenizerSpec, resolve_tokenizer_path
from tests.builders import make_df
from tests.llm.texts import EDGE_CASE_TEXTS

EOS_TOKEN_ID = 50256
TURN_SCHEMA = "conv_id long, turn int, role string, text string"
PAIR_SCHEMA = "pair long, chosen array<struct<role string, text string>>, rejected array<struct<role string, text string>>"
# All conversation turns are synthetic.
ASK = ("user", "Two and two?")
GOOD = ("assistant", "Four.")
BAD = ("assistant", "Five.")
THANKS = ("user", "Thanks")


@pytest.fixture(scope="module")
def by_hand():
    tokenizer = TokenizerSpec(resolve_tokenizer_path(BYTE_BPE)).load()
    tokenizer.encode_special_tokens = True

    def format_pair(*conversations):
        chosen, rejected = (
            [(role or "unknown", text or "") for role, text in conv or []]
            for conv in conversations
        )
        n_shared = len(
            list(takewhile(lambda turns: turns[0] == turns[1], zip(chosen, rejected)))
        )
        row = {"n_shared": n_shared}
        segments = {
            "prompt": chosen[:n_shared],
            "chosen": chosen[n_shared:],
            "rejected": rejected[n_shared:],
        }
        for name, turns in segments.items():
            row |= {name: "", f"{name}_ids": [], f"{name}_mask": []}
            for role, text in turns:
                header = tokenizer.encode(f"<|{role}|>\n").ids
                body = [*tokenizer.encode(text).ids, EOS_TOKEN_ID]
                row[name] += f"<|{role}|>\n{text}<|endoftext|>"
                row[f"{name}_ids"] += header + body
                row[f"{name}_mask"] += [False] * len(header) + [
                    role == "assistant"
                ] * len(body)
        del row["prompt_mask"]
        return row | {"usable": any(row["chosen_mask"]) and any(row["rejected_mask"])}

    return format_pair


def test_formatted_pairs_match_reference(spark, by_hand):
    cases = [
        ([ASK, GOOD], [ASK, BAD]),
        ([ASK, GOOD], [ASK, BAD]),
        ([ASK, GOOD, ASK, GOOD, THANKS], [ASK, GOOD, ASK, BAD, THANKS]),
        ([ASK, GOOD], [ASK, GOOD]),
        ([ASK], [ASK, BAD]),
        ([GOOD], [("user", GOOD[1])]),
        (None, [ASK]),
        ([], []),
        ([(None, None), GOOD], [(None, ""), BAD]),
        ([ASK, *(("assistant", text) for text in EDGE_CASE_TEXTS)], [ASK, BAD]),
    ]
    pairs = make_df(
        spark, PAIR_SCHEMA, [(pair_id, *pair) for pair_id, pair in enumerate(cases)]
    )
    pairs = pairs.withColumns({"prompt": F.lit(1), "segments": F.lit("theirs")})
    rows = (
        format_preferences(pairs, resolve_tokenizer_path(BYTE_BPE))
        .toArrow()
        .sort_by("pair")
        .to_pylist()
    )
    assert rows == [
        {"pair": n, "segments": "theirs", **by_hand(*pair)}
        for n, pair in enumerate(cases)
    ]
    assert rows[-1]["chosen_ids"].count(EOS_TOKEN_ID) == len(EDGE_CASE_TEXTS)
    assert (
        format_preferences(pairs.limit(0), resolve_tokenizer_path(BYTE_BPE)).collect()
        == []
    )


def test_turns_are_sorted_and_deduplicated(spark):
    chosen = make_df(
        spark,
        TURN_SCHEMA,
        [
            (1, 9, *GOOD),
            (1, None, *ASK),
            (1, 9, *GOOD),
            (None, 0, *ASK),
            (2, 0, *THANKS),
        ],
    )
    rejected = make_df(
        spark,
        TURN_SCHEMA,
        [(1, 0, *ASK), (1, 1, *GOOD), (1, 1, *BAD), (None, 0, None, None)],
    )
    pairs = pair_conversations(chosen.withColumn("side", F.lit(3)), rejected)
    assert {row.conv_id: (row.chosen, row.rejected) for row in pairs.collect()} == {
        None: ([ASK], [("unknown", "")]),
        1: ([ASK, GOOD], [ASK, BAD, GOOD]),
        2: ([THANKS], []),
    }
    assert pair_conversations(chosen.limit(0), rejected.limit(0)).collect() == []


def test_concatenated_parts_match_unsplit_conversation(spark, by_hand):
    chosen = [
        ("assistant" if turn % 2 else "user", f"turn {turn}") for turn in range(23)
    ]
    rejected = [*chosen[:7], BAD, *chosen[8:20]]
    turn_dfs = (
        make_df(
            spark,
            TURN_SCHEMA,
            [(2, 0, *ASK), *((1, n, *t) for n, t in enumerate(conv))],
        )
        for conv in (chosen, rejected)
    )
    pairs = pair_conversations(*turn_dfs, max_turns=5)
    result = format_preferences(
        pairs, resolve_tokenizer_path(BYTE_BPE), forked_column="forked"
    )
    *parts, short_conv = sorted(result.collect())
    assert ([row.part for row in parts], short_conv.conv_id) == (list(range(5)), 2)
    for name, expected in by_hand(chosen, rejected).items():
        if isinstance(expected, str | list):
            assert [item for row in parts for item in row[name]] == list(expected)


def test_end_token_must_be_a_special_token(spark):
    with pytest.raises(ValueError, match="special tokens"):
        format_preferences(
            make_df(spark, PAIR_SCHEMA, []),
            resolve_tokenizer_path(BYTE_BPE),
            ChatTemplate(end_token="</s>"),
        )
