"""Tokenize documents and split the token ids into chunks of a maximum sequence length."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from leadlight.llm.tables import long_id, sanitized_text
from leadlight.llm.tasks import Columns, map_slices
from leadlight.parallel import ensure_parallelism

CAPACITY = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level BPE applies before merging.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The regex engines in tiktoken and `tokenizers` may use different Unicode versions, so they can
# disagree on characters outside Latin, Cyrillic and common punctuation.
_TIKTOKEN_UNSAFE_CHARACTER = re.compile(
    "[^\x00-\u024f\u0400-\u04ff\u2010-\u2027\u20ac]"
)
# tiktoken handles whitespace or non-whitespace runs of twice this length poorly.
_RUN_PROBE = 500


def tokenize_and_split(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    eos_token_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and split into chunks of up to `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (token ids as little-endian uint32).
    Only a document's first chunk can be shorter than `capacity`. Null or empty text yields just
    the EOS token. Each row is a separate document regardless of its id; other columns are ignored.
    `tokenizer_path` is a `tokenizers` file on the driver and defaults to one in `$TOKENIZER_DIR`.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    definition = docs_df.sparkSession.sparkContext.broadcast(
        Path(path).read_text(encoding="utf-8")
    )

    def split_tokens(doc_id: int | None, tokens: np.ndarray) -> Iterator[tuple]:
        ids = np.append(tokens, np.uint32(eos_token_id)).astype("<u4", copy=False)
        end_offsets = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for chunk_index, end in enumerate(end_offsets):
            start = max(0, end - capacity)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = _get_encoder(definition.value)
        for batch in batches:
            encoded = zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())
            )
            yield list(
                zip(
                    *(
                        chunk
                        for document in encoded
                        for chunk in split_tokens(*document)
                    )
                )
            )

    texts_df = ensure_parallelism(docs_df.select(long_id(), sanitized_text()), "doc_id")
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(texts_df, tokenize, schema)


class Encoder:
    """Encodes text to the same ids as the `tokenizers` library, without adding special tokens.

    tiktoken is five times faster for plain byte-level BPE, so it is loaded with the same
    vocabulary and used as a fast path for texts where both libraries are guaranteed to agree.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._definition = definition
        self._added = [token["content"] for token in config["added_tokens"]]
        self._quick = _to_tiktoken(config) if _is_plain_byte_bpe(config) else None

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Return the token ids for each text."""
        return [self._ids_of(text) for text in texts]

    def _ids_of(self, text: str) -> np.ndarray:
        if self._quick and self._is_ordinary(text):
            return self._quick.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _is_ordinary(self, text: str) -> bool:
        windows = (
            text[end - _RUN_PROBE : end]
            for end in range(_RUN_PROBE, len(text), _RUN_PROBE)
        )
        return (
            all(" " in window and not window.isspace() for window in windows)
            and not any(token in text for token in self._added)
            and (text.isascii() or not _TIKTOKEN_UNSAFE_CHARACTER.search(text))
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the config is a byte-level BPE with no extras and ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config["normalizer"]
        or (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return bool((np.diff(merged_ids) > 0).all())


def _to_tiktoken(config: dict) -> tiktoken.Encoding:
    # The vocabulary stores printable bytes as-is and maps the rest, in order, to U+0100 onwards.
    non_printable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    codepoint_to_byte = {256 + index: byte for index, byte in enumerate(non_printable)}
    added_token_ids = {token["id"] for token in config["added_tokens"]}
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
        if rank not in added_token_ids
    }
    return tiktoken.Encoding(
        "bpe", pat_str=_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
