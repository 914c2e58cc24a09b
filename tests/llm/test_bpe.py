import json
import struct
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from pyspark.sql import functions as F

from keepwell.errors import MissingInputError
from keepwell.llm.bpe import ChunkEncoder, MergeTable, bpe_decode, bpe_encode
from keepwell.llm.chunks import ChunkCache
from keepwell.llm.queries import BYTE_BPE, WORD_BPE
from keepwell.llm.vocabulary import (
    TokenizerSpec,
    build_library_encoder,
    resolve_tokenizer_path,
)
from tests.builders import make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    edge_case_text_lists,
    column,
    documents,
    generate_text,
)

parametrize_tokenizers = pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])


@cache
def encoders(name):
    """Return the reference tokenizer and two encoders that must match it. One has a small cache to force evictions."""
    spec = TokenizerSpec(resolve_tokenizer_path(name))
    return (
        spec.load(),
        ChunkCache(spec.cuts, ChunkEncoder(spec, MergeTable(spec)), 5_000),
        build_library_encoder(spec),
    )


def expected_ids(name, texts):
    return [
        encoders(name)[0].encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@parametrize_tokenizers
@settings(max_examples=300, deadline=None)
@given(edge_case_text_lists)
def test_chunked_encoders_match_reference_token_ids(name, texts):
    for encoder in encoders(name)[1:]:
        ids, offsets = encoder(pa.array(texts))
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected_ids(name, texts)


@parametrize_tokenizers
def test_repeated_symbols_merge_left_to_right(name):
    texts = [
        symbol * n + suffix
        for symbol in ("a", "!", ".", "ha", "0")
        for n in range(1, 40)
        for suffix in ("", "s")
    ]
    assert encoders(name)[1](pa.array(texts))[0].tolist() == sum(
        expected_ids(name, texts), []
    )


@parametrize_tokenizers
def test_encode_and_decode_match_reference_on_edge_cases(spark, name):
    docs_df = documents(spark, EDGE_CASE_TEXTS, ["Token_Ids", "decoded", "_result"])
    path = resolve_tokenizer_path(name)
    result_df = bpe_decode(bpe_encode(docs_df, path), path)
    assert sorted(result_df.columns) == [
        "_result",
        "decoded",
        "doc_id",
        "text",
        "token_ids",
    ]
    rows = result_df.toArrow().sort_by("doc_id")
    ids = expected_ids(name, EDGE_CASE_TEXTS)
    assert rows["token_ids"].to_pylist() == ids
    assert rows["decoded"].to_pylist() == encoders(name)[0].decode_batch(
        ids, skip_special_tokens=False
    )
    if name == BYTE_BPE:
        assert rows["decoded"].to_pylist() == [text or "" for text in EDGE_CASE_TEXTS]
    single_pass = (
        bpe_encode(docs_df, path, ["packed_ids", "decoded"]).toArrow().sort_by("doc_id")
    )
    assert single_pass["decoded"] == rows["decoded"]
    assert single_pass["packed_ids"].to_pylist() == [
        struct.pack(f"<{len(row_ids)}I", *row_ids) for row_ids in ids
    ]
    assert bpe_decode(bpe_encode(docs_df.limit(0), path), path).collect() == []


def test_decode_skips_null_and_out_of_vocabulary_ids(spark):
    partial_char_ids = expected_ids(BYTE_BPE, ["\U0001f600"])[0][:1]
    rows = enumerate([None, [], [64, None, 10**6, -5, 65], partial_char_ids])
    decoded_df = bpe_decode(
        make_df(spark, "doc_id long, token_ids array<int>", rows),
        resolve_tokenizer_path(BYTE_BPE),
    )
    assert column(decoded_df, "decoded") == ["", "", "ab", "�"]


def test_invalid_bytes_are_read_as_replacement_characters(spark):
    docs_df = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.unhex(F.lit("61FF62")).cast("string").alias("text"),
    )
    assert column(
        bpe_encode(docs_df, resolve_tokenizer_path(BYTE_BPE)), "token_ids"
    ) == expected_ids(BYTE_BPE, ["a�b"])


def test_unsupported_tokenizer_files_raise_or_skip_chunking(spark, tmp_path):
    config = json.loads(resolve_tokenizer_path(BYTE_BPE).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    spec = TokenizerSpec(tmp_path / "prefixed.json")
    text = generate_text(1, 20) + ",\nend."
    assert (
        build_library_encoder(spec)(pa.array([text]))[0].tolist()
        == spec.load().encode(text).ids
    )

    config["model"]["merges"].reverse()
    (tmp_path / "backwards.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="must come after"):
        bpe_encode(documents(spark, []), tmp_path / "backwards.json")
    with pytest.raises(MissingInputError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path("absent.json", str(tmp_path))
