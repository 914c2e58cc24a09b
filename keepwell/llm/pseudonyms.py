"""Replace PII with keyed, format-preserving pseudonyms.

A pseudonym depends only on the key and the value, so the mapping is consistent across documents, partitions and
runs without a lookup table or a shuffle. Distinct values of the same format never collide.
"""

import re
from collections.abc import Collection, Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from keepwell.llm.batches import (
    MEGABYTE,
    map_texts,
    quoted_col,
    unique_column_name,
    with_fields,
)
from keepwell.llm.feistel import FeistelCipher
from keepwell.llm.pii_formats import PII_FORMATS, PREFILTER_PATTERN
from keepwell.schemas import INT, STRING, schema

MIN_KEY_BYTES = 16
SPANS_TYPE = ArrayType(schema(kind=STRING, start=INT, end=INT))


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    kinds: Collection[str] = tuple(PII_FORMATS),
    text_column: str = "text",
    reverse: bool = False,
) -> DataFrame:
    """Pseudonymize the PII in a text column and add ``n_pii`` and ``pii_spans`` (code point offsets in the new text).

    Only valid values are replaced, and their pseudonyms are also valid: cards pass the Luhn check, IBANs pass mod 97,
    and dates are calendar dates from 1900 to 2099. No value maps to itself. The mapping is consistent regardless of
    separators and ASCII case. Names and street addresses are not detected. Anyone with the key can restore the
    originals with ``reverse``, so store it separately from the corpus. Values next to other digit groups, such as a
    card number after a year, are also detected. This is the only case where ``reverse`` can be incorrect, if the
    pseudonym happens to form another valid value with the adjacent digits.

    Texts without PII, including null and empty ones, are unchanged and have no spans. Rows are processed
    independently and are not deduplicated.
    """
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"The key must have at least {MIN_KEY_BYTES} bytes")
    if unknown := set(kinds) - set(PII_FORMATS):
        raise ValueError(
            f"Unknown kinds {sorted(unknown)}; choose from {list(PII_FORMATS)}"
        )
    text = quoted_col(text_column)
    temp_column = unique_column_name(docs, "rewritten")
    pseudonymizer = Pseudonymizer(key, kinds, -1 if reverse else 1)

    def rewrite_batch(texts: pa.Array) -> dict[str, Any]:
        new_texts = [None] * len(texts)
        spans = [[]] * len(texts)
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).tolist():
            new_text, spans[row] = pseudonymizer.rewrite(texts[row].as_py())
            new_texts[row] = new_text if spans[row] else None
        return {
            temp_column: new_texts,
            "n_pii": list(map(len, spans)),
            "pii_spans": spans,
        }

    output_schema = schema(**{temp_column: STRING}, n_pii=INT, pii_spans=SPANS_TYPE)
    annotated_docs = with_fields(
        docs, map_texts(text, lambda: rewrite_batch, output_schema, 4 * MEGABYTE)
    )
    return annotated_docs.withColumn(text_column, F.coalesce(temp_column, text)).drop(
        temp_column
    )


class Pseudonymizer:
    """Detects the selected kinds of PII in a text and replaces each value using its format's keyed permutation."""

    def __init__(
        self,
        key: bytes,
        kinds: Collection[str] = tuple(PII_FORMATS),
        direction: int = 1,
    ):
        self.step = partial(FeistelCipher(key).step, direction=direction)
        self.kinds = frozenset(kinds)
        self.hint = re.compile(PREFILTER_PATTERN)
        self.pattern = re.compile(
            "|".join(
                f"{fmt.after}(?P<{kind}>{fmt.pattern})"
                for kind, fmt in PII_FORMATS.items()
            )
        )

    def pseudonym(self, kind: str, value: str) -> str | None:
        """Cycle-walk to the next value of the same shape, or return None if ``value`` is invalid."""
        fmt = PII_FORMATS[kind]
        step = partial(self.step, tweak=fmt.linked_with or kind)
        if not (shape := fmt.shape(value)):
            return None
        while fmt.shape(value := fmt.permute(value, step)) != shape:
            pass
        return value

    def rewrite(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        """Return the pseudonymized text and a (kind, start, end) span for each replacement."""
        pieces = []
        spans = []
        input_pos = 0
        output_pos = 0
        line_start = 0
        for line in text.split("\n"):
            line_end = line_start + len(line)
            for match in (
                self._values(text, line_start, line_end)
                if self.hint.search(line)
                else ()
            ):
                if (kind := match.lastgroup) in self.kinds:
                    pseudonym = self.pseudonym(kind, match[kind])
                    pieces += [text[input_pos : match.start(kind)], pseudonym]
                    start = output_pos + match.start(kind) - input_pos
                    input_pos = match.end(kind)
                    output_pos = start + len(pseudonym)
                    spans.append((kind, start, output_pos))
            line_start = line_end + 1
        return "".join([*pieces, text[input_pos:]]), spans

    def _values(self, text: str, start: int, stop: int) -> Iterator[re.Match]:
        """Yield the valid PII matches in a line, including those that overlap a candidate that fails validation."""
        while candidate := self.pattern.search(text, start, stop):
            match = candidate
            while match and not PII_FORMATS[match.lastgroup].shape(
                match[match.lastgroup]
            ):
                match = self.pattern.match(
                    text, match.start(), text.rfind(" ", *match.span())
                )
            if match:
                yield match
            # Invalid candidates that contain digits are short, so rescanning them still takes linear time.
            should_rescan = not match and any(map(str.isdigit, candidate[0]))
            start = (
                candidate.start() + 1 if should_rescan else (match or candidate).end()
            )
