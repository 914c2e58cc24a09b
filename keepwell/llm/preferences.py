"""Build preference pairs for training: a prompt from two conversations' common prefix, and two masked completions."""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from keepwell.llm.arrays import flatten_lists, to_list_array
from keepwell.llm.batches import sanitize_text, unique_column_name, with_fields
from keepwell.llm.chunks import ChunkCache
from keepwell.llm.joins import broadcast_if_small
from keepwell.llm.vocabulary import TokenizerSpec, build_library_encoder
from keepwell.operators.ranking import with_row_number
from keepwell.runtime import materialize
from keepwell.schemas import INT, UNKNOWN, schema

SIDES = ("chosen", "rejected")
IDS = ArrayType(INT)
MASK = ArrayType(BooleanType())
TOKENS_SCHEMA = schema(
    prompt_ids=IDS,
    chosen_ids=IDS,
    chosen_mask=MASK,
    rejected_ids=IDS,
    rejected_mask=MASK,
)
PAIRS_PER_BATCH = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``header``, text and ``end_token``, which must be one of the tokenizer's special tokens."""

    header: str = "<|{role}|>\n"
    end_token: str = "<|endoftext|>"
    trained_role: str = "assistant"

    def opening(self, turn: Column) -> Column:
        """Render the header for a turn."""
        return F.replace(F.lit(self.header), F.lit("{role}"), turn["role"])

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        rendered = F.transform(
            turns,
            lambda turn: F.concat(
                self.opening(turn), turn["text"], F.lit(self.end_token)
            ),
        )
        return F.array_join(rendered, "")


def pair_conversations(
    chosen: DataFrame, rejected: DataFrame, max_turns: int = 256
) -> DataFrame:
    """Aggregate two tables of ``conv_id``, ``turn``, ``role`` and ``text`` into ``chosen`` and ``rejected`` arrays.

    Turns are sorted by number (nulls first), then by role and text. Rows are deduplicated, a missing side becomes an
    empty array, and null is a valid id. Other columns are ignored. To avoid collecting a long conversation in one
    task, those with more than ``max_turns`` turns are split into consecutive rows numbered by ``part``, with
    ``forked`` set if the sides diverged in an earlier part. All other conversations have a single part, 0.
    """
    side_dfs = [
        df.select(
            F.struct("conv_id").alias("pair"),
            F.lit(side).alias("side"),
            "turn",
            _normalize_turn(df).alias("said"),
        )
        for side, df in zip(SIDES, (chosen, rejected))
    ]
    turns = side_dfs[0].unionByName(side_dfs[1])
    turn_counts = turns.groupBy("pair", "side").count()
    oversized_keys = broadcast_if_small(
        turn_counts.filter(F.col("count") > max_turns).select("pair").distinct()
    )
    pairs = _group_turns(
        turns.join(oversized_keys, "pair", "left_anti"), F.lit(0)
    ).withColumn("forked", F.lit(False))
    if not oversized_keys.isEmpty():
        distinct_turns = materialize(
            turns.join(oversized_keys, "pair", "left_semi").distinct()
        )
        numbered_turns = with_row_number(
            distinct_turns, "place", ["turn", "said"], ["pair", "side"]
        )
        parts = materialize(
            _group_turns(numbered_turns, F.floor((F.col("place") - 1) / max_turns))
        )
        forks = broadcast_if_small(
            parts.filter("chosen <> rejected")
            .groupBy("pair")
            .agg(F.min("part").alias("fork"))
        )
        is_forked = F.coalesce(F.col("part") > F.col("fork"), F.lit(False))
        pairs = pairs.unionByName(
            parts.join(forks, "pair", "left")
            .withColumn("forked", is_forked)
            .drop("fork")
        )
    return pairs.select("pair.conv_id", "part", "forked", *SIDES)


def format_preferences(
    pairs: DataFrame,
    tokenizer_path: str | Path,
    template: ChatTemplate = ChatTemplate(),
    forked_column: str | None = None,
) -> DataFrame:
    """Split ``chosen`` and ``rejected`` (arrays of ``role`` and ``text`` structs) into a prompt and two completions.

    The common prefix of ``n_shared`` turns is rendered once as ``prompt`` and ``prompt_ids``. The rest of each side
    becomes its text, token ids and loss mask, which is true for the text and end token of the trained role's turns.
    A pair is ``usable`` if both masks contain a true value. Identical conversations have empty completions, so they
    are not usable. Rows flagged in ``forked_column`` continue conversations that already diverged and get no prompt.

    Null arrays and texts are treated as empty, and null roles as ``unknown``. Special tokens within a text are encoded
    as plain text, so they cannot inject an end of turn. Rows are formatted independently and are not deduplicated.
    """
    spec = TokenizerSpec(tokenizer_path)
    if template.end_token not in spec.added:
        raise ValueError(
            f"{template.end_token} is not among the tokenizer's special tokens {list(spec.added)}"
        )
    normalized = (
        F.transform(F.coalesce(side, F.array()), _normalize_turn).alias(side)
        for side in SIDES
    )
    pairs = with_fields(pairs, F.struct(*normalized))
    turn_matches = F.array_append(
        F.zip_with(*SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    n_shared = F.array_position(turn_matches, False).cast("int") - 1
    if forked_column:
        n_shared = F.when(F.col(forked_column), 0).otherwise(n_shared)
    pairs = with_fields(pairs, F.struct(n_shared.alias("n_shared")))

    temp_column = unique_column_name(pairs, "segments")
    completions = (
        F.slice(side, F.col("n_shared") + 1, F.size(side)).alias(side) for side in SIDES
    )
    pairs = pairs.withColumn(
        temp_column,
        F.struct(F.slice("chosen", 1, F.col("n_shared")).alias("prompt"), *completions),
    )
    segments = {name: F.col(temp_column)[name] for name in ("prompt", *SIDES)}
    pairs = with_fields(
        pairs,
        F.struct(
            *(template.render(turns).alias(name) for name, turns in segments.items())
        ),
    )
    pairs = with_fields(pairs, _tokenize_segments(segments, spec, template)).drop(
        temp_column
    )
    is_usable = F.array_contains("chosen_mask", True) & F.array_contains(
        "rejected_mask", True
    )
    return with_fields(pairs, F.struct(is_usable.alias("usable")))


def _normalize_turn(turn: Column | DataFrame) -> Column:
    role = F.coalesce(F.make_valid_utf8(turn["role"]), F.lit(UNKNOWN))
    return F.struct(role.alias("role"), sanitize_text(turn["text"]).alias("text"))


def _group_turns(turns: DataFrame, part: Column) -> DataFrame:
    def collect_sorted_turns(side: str) -> Column:
        side_turns = F.collect_set(
            F.when(F.col("side") == side, F.struct("turn", "said"))
        )
        return F.sort_array(side_turns)["said"].alias(side)

    return (
        turns.withColumn("part", part.cast("int"))
        .groupBy("pair", "part")
        .agg(*map(collect_sorted_turns, SIDES))
    )


def _tokenize_segments(
    segments: dict[str, Column], spec: TokenizerSpec, template: ChatTemplate
) -> Column:
    end_id = spec.added[template.end_token]
    field_names = TOKENS_SCHEMA.names

    def to_encoder_input(turn: Column) -> Column:
        is_trained = turn["role"] == template.trained_role
        return F.struct(
            F.array(template.opening(turn), turn["text"]).alias("texts"),
            is_trained.alias("trained"),
        )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = build_library_encoder(spec, match_special_tokens=False)
        for batch in batches:
            for start in range(0, len(batch), PAIRS_PER_BATCH):
                arrays = batch[start : start + PAIRS_PER_BATCH].flatten()
                (prompt, _), chosen, rejected = (
                    _encode_turns(turns, encoder, end_id) for turns in arrays
                )
                yield pa.StructArray.from_arrays(
                    [prompt, *chosen, *rejected], field_names
                )

    encoder_input = F.struct(
        *(
            F.transform(turns, to_encoder_input).alias(name)
            for name, turns in segments.items()
        )
    )
    return F.arrow_udf(encode, TOKENS_SCHEMA)(encoder_input)


def _encode_turns(
    turn_lists: pa.Array, encoder: ChunkCache, end_id: int
) -> tuple[pa.Array, pa.Array]:
    """Return the token ids and loss mask for each list of turns.

    Headers and texts are encoded separately so that no token crosses a mask boundary.
    """
    turns, turn_offsets = flatten_lists(turn_lists)
    texts, is_trained = turns.flatten()
    ids, offsets = encoder(texts.flatten())
    ids = np.insert(ids.view(np.int32), offsets[2::2], end_id)
    offsets = offsets + np.arange(len(offsets)) // 2
    span_mask = np.zeros(2 * len(turns), bool)
    span_mask[1::2] = is_trained.to_numpy(zero_copy_only=False)
    row_offsets = offsets[2 * turn_offsets]
    return to_list_array(ids, row_offsets), to_list_array(
        np.repeat(span_mask, np.diff(offsets)), row_offsets
    )
