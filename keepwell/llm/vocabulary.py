"""Load tokenizer files and encode text with the ``tokenizers`` library."""

import json
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import BPE

from keepwell.errors import MissingInputError
from keepwell.llm.chunks import ChunkCache
from keepwell.llm.words import SPACE, between

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Punctuation that never shares a token with the preceding letter.
WORD_ENDINGS = b'!"#$%&()*,.:;?'
# Pre-tokenization pattern of word-level BPE tokenizers: contractions, letters, single digits and other symbols.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# An optional space followed by Latin-1 letters, which are classified the same in every Unicode version.
PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of the file ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    Only the driver reads the file; its contents are serialized with the tasks.
    """
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder or not Path(folder, name).is_file():
        raise MissingInputError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to a folder that holds {name}"
        )
    return Path(folder, name)


class TokenizerSpec:
    """A tokenizer's JSON ``source`` and the rules for splitting text without changing its token IDs."""

    def __init__(self, path: str | Path):
        self.source = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.source)
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        self.added_verbatim = not any(
            token[flag] for token in config["added_tokens"] for flag in flags
        )
        added_bytes = "".join(self.added).encode()
        self._opens_word, self._ends_word = np.zeros((2, 256), bool)
        is_splittable = (
            self.added_verbatim
            and _splits_at_words(config)
            and not set(added_bytes) & set(b" \n")
        )
        only_byte_level = (
            is_splittable and config["pre_tokenizer"]["type"] == "ByteLevel"
        )
        self.keeps_plain_words = only_byte_level and not any(
            map(PLAIN_WORD_PATTERN.fullmatch, self.added)
        )
        if is_splittable:
            self._opens_word[SPACE + 1 :] = True
            self._opens_word[
                [*WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in self.added)]
            ] = False
            self._ends_word[list(set(WORD_ENDINGS) - set(added_bytes))] = True

    def load(self) -> Tokenizer:
        """Load the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark split points before a word's leading space or trailing punctuation, and around its leading newline.

        If the tokenizer is not known to split on word boundaries, nothing is marked and texts are encoded whole.
        """
        split_mask = np.zeros(len(data), bool)
        prev_bytes = data[:-1]
        word_follows = self._opens_word[data[1:]]
        line_starts = word_follows & (prev_bytes == ord("\n"))
        split_mask[:-1] = line_starts | word_follows & (prev_bytes == SPACE)
        split_mask[1:] |= line_starts | self._ends_word[data[1:]] & between(
            prev_bytes | 0x20, "a", "z"
        )
        return split_mask


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _splits_at_words(config: dict) -> bool:
    normalizers = _get_stage_steps(config["normalizer"], "normalizers")
    match _get_stage_steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return not normalizers
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            collapse_whitespace = {
                "type": "Replace",
                "pattern": {"Regex": r"\s+"},
                "content": " ",
            }
            split_safe_normalizers = (
                {"type": "NFC"},
                {"type": "Lowercase"},
                collapse_whitespace,
            )
            return pattern == WORD_PATTERN and all(
                step in split_safe_normalizers for step in normalizers
            )
    return False


def byte_alphabet() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Printable bytes keep their code point; others start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != SPACE
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def build_library_encoder(
    spec: TokenizerSpec, match_special_tokens: bool = True
) -> ChunkCache:
    """Build a caching ``tokenizers`` encoder. Special tokens are plain text unless ``match_special_tokens`` is set."""
    tokenizer = spec.load()
    tokenizer.encode_special_tokens = not match_special_tokens
    if isinstance(tokenizer.model, BPE):
        # ChunkCache makes the model's own cache redundant, and a worker would retain one for every task it has run.
        tokenizer.model._resize_cache(0)
    tokenize = tokenizer.model.tokenize
    byte_to_char = "".join(sorted(byte_alphabet(), key=byte_alphabet().get))

    def encode(chunks: Sequence[str]) -> Iterator[bytes]:
        for chunk in chunks:
            # Fast path: plain words can skip pre-tokenization, which dominates the library's runtime.
            if spec.keeps_plain_words and PLAIN_WORD_PATTERN.fullmatch(chunk):
                ids = [
                    token.id
                    for token in tokenize(
                        chunk.encode().decode("latin-1").translate(byte_to_char)
                    )
                ]
            else:
                ids = tokenizer.encode(chunk, add_special_tokens=False).ids
            yield array("I", ids).tobytes()

    return ChunkCache(spec.cuts, encode)
