import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keepwell.llm.queries import PSEUDONYM_KEY_CONF, WORD_BPE, get_pseudonym_key
from keepwell.llm.vocabulary import TokenizerSpec, resolve_tokenizer_path
from tests.builders import make_df, sorted_rows
from tests.llm.texts import SYLLABLES, generate_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "rejected",
    "score",
    "row",
    "component_id",
    "matches",
    "contaminated",
    "n_pii",
    "token_ids",
    "decoded",
)
BENCHMARK_ITEM = generate_text(900, 30)
CLEAN_DOCUMENTS = {
    seed: (generate_text(seed, 120, lang), lang)
    for seed, lang in enumerate([*SYLLABLES] * 15)
}
# The email address and date are synthetic.
EDGE_CASE_DOCUMENTS = {
    100: (None, "north"),
    101: ("", None),
    102: ("1234 5678", "north"),
    103: CLEAN_DOCUMENTS[0],
    104: (CLEAN_DOCUMENTS[1][0] + " ción", "south"),
    105: (f"{generate_text(901, 100)} {BENCHMARK_ITEM}", "north"),
    106: (f"{generate_text(902, 100)} ada@example.com May 5, 1999", None),
    107: (generate_text(903, 30_000), "north"),
}


def write_tables(spark, folder, rows):
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            (n, text, lang, None, len(text) if text else None)
            for n, (text, lang) in rows
        ],
    )
    docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs"))).write.parquet(
        str(folder / "documents.parquet")
    )
    make_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        str(folder / "benchmark.parquet")
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    write_tables(
        spark,
        tmp_path,
        [
            *CLEAN_DOCUMENTS.items(),
            *EDGE_CASE_DOCUMENTS.items(),
            (2, CLEAN_DOCUMENTS[2]),
        ],
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    remaining_ids = sorted([*CLEAN_DOCUMENTS, *EDGE_CASE_DOCUMENTS, 2])
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [(100, 101, 102), (2, 103, 104), (105,), ()]
    ):
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage_name))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert (
            stage_df.dtypes
            == spark.read.parquet(str(tmp_path / "documents.parquet")).dtypes
        )
        assert sorted_rows(stage_df, "doc_id", *CONFLICTING_COLUMNS) == [
            (doc_id, *["theirs"] * len(CONFLICTING_COLUMNS)) for doc_id in remaining_ids
        ]

    texts = dict(
        sorted_rows(
            stage_df.filter(F.col("n_chars") == F.length("text")), "doc_id", "text"
        )
    )
    assert [
        doc_id
        for doc_id in remaining_ids
        if texts[doc_id] != (CLEAN_DOCUMENTS | EDGE_CASE_DOCUMENTS)[doc_id][0]
    ] == [106]
    tokenizer = TokenizerSpec(resolve_tokenizer_path(WORD_BPE)).load()
    assert sorted_rows(encoded_df, "doc_id", "token_ids") == [
        (n, tokenizer.encode(text).ids) for n, text in texts.items()
    ]


def test_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("key", ["a made-up key for this test", None])
def test_reads_pseudonym_key_from_session_conf_or_warns(spark, caplog, key):
    session = spark.newSession()
    if key:
        session.conf.set(PSEUDONYM_KEY_CONF, key)
    assert (get_pseudonym_key(session).decode() == key) is bool(key)
    assert (PSEUDONYM_KEY_CONF in caplog.text) is not bool(key)
