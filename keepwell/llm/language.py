"""Language identification: train a classifier on a bounded sample of labelled texts and apply it to a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from keepwell.llm.batches import map_texts, quoted_col, sanitize_text, with_fields
from keepwell.llm.language_model import LanguageModel, LanguageParams, fit
from keepwell.operators.ranking import exclusive_running_sum
from keepwell.runtime import materialize
from keepwell.schemas import DOUBLE, STRING, schema

MAX_LANGUAGES = 1_000
PREDICTION_SCHEMA = schema(lang_pred=STRING, score=DOUBLE, rejected=BooleanType())


def train_language_model(
    labelled_docs: DataFrame,
    params: LanguageParams = LanguageParams(),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a classifier on the text and label columns. No other column is read, and row order does not matter.

    Rows with no label or no letters are ignored, and duplicates count once. ``params`` limits the sample size.
    """
    rows = labelled_docs.select(
        quoted_col(text_column).alias("text"),
        quoted_col(label_column).cast("string").alias("lang"),
    )
    sample = _sample_balanced(
        rows.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")), params
    )
    sample = sample.withColumns(
        {name: sanitize_text(F.col(name)) for name in ("text", "lang")}
    ).toArrow()
    sample = sample.sort_by([("turn", "ascending"), ("lang", "ascending")])
    return fit(sample["text"].combine_chunks(), sample["lang"].to_pylist(), params)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the most likely language as ``lang_pred``, its calibrated probability as ``score``, and ``rejected``.

    A text is rejected if its score is below the model's threshold. Null texts and texts without letters get ``und``
    with score 0 and are rejected. A model with no training data predicts ``und`` for every text and rejects only
    null or letterless ones. Ties are broken by language name. Identical texts get identical results.
    """
    return with_fields(
        docs,
        map_texts(quoted_col(text_column), lambda: model.predict, PREDICTION_SCHEMA),
    )


def _sample_balanced(rows: DataFrame, params: LanguageParams) -> DataFrame:
    """Sample distinct full texts by hash, stratified by language. Sorting by ``turn`` interleaves languages evenly."""
    # Exclude texts larger than an eighth of the size budget so that no single text dominates the sample.
    rows = rows.filter(F.octet_length("text") <= params.max_characters // 8)
    rows = rows.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    text_counts = materialize(
        rows.groupBy("lang").agg(F.count_distinct("draw").alias("texts"))
    )
    if (n_languages := text_counts.count()) > MAX_LANGUAGES:
        raise ValueError(
            f"{n_languages} labels are more than the {MAX_LANGUAGES} languages that can be learnt"
        )
    ranked = rows.join(F.broadcast(text_counts), "lang").select(
        "lang", "text", F.expr("draw * texts").alias("turn")
    )
    sample = ranked.filter(
        F.col("turn") * n_languages <= params.max_examples
    ).distinct()
    sample = sample.orderBy("turn", "lang").limit(params.max_examples)
    cumulative_chars = exclusive_running_sum(
        F.length("text"), [], ["turn", "lang"]
    ) + F.length("text")
    return sample.withColumn("characters", cumulative_chars).filter(
        F.col("characters") <= params.max_characters
    )
