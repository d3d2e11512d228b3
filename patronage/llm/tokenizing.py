"""A common interface for pretrained tokenizers that encodes texts into a flat array of token ids."""

import base64
import os
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers

from patronage.llm.batches import build_string_array, flatten_bytes
from patronage.llm.ragged import lengths_to_offsets

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex used with byte-level BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 40

# Returns the token ids of all texts as one flat array, plus each text's offset into it.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer that is serialized with each task, so executors do not need access to its file."""

    new_encoder: Callable[[], Encoder]
    size: int
    end_id: int

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian dtype (uint16 or uint32) that fits every token id."""
        return np.dtype("<u2" if self.size <= 2**16 else "<u4")


def load_tokenizer(
    path: str | None = None, end_token: str = "<|endoftext|>"
) -> Tokenizer:
    """Load a tokenizer from a ``.tiktoken``, Hugging Face ``.json`` or SentencePiece ``.model`` file.

    ``path`` defaults to `DEFAULT_TOKENIZER_FILE` in the folder set by the ``TOKENIZER_DIR`` environment variable.
    The end-of-document id is the highest rank plus 1 for a rank file, the id of ``end_token`` for a JSON file, or
    the EOS id for SentencePiece. Special token strings in the input are encoded as ordinary text.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    content = file.read_bytes()
    match file.suffix:
        case ".tiktoken":
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, content.splitlines())
            }
            end_id = max(ranks.values()) + 1
            return Tokenizer(partial(_CachedBpeEncoder, ranks), end_id + 1, end_id)
        case ".json":
            model = tokenizers.Tokenizer.from_buffer(content)
            if (end_id := model.token_to_id(end_token)) is None:
                raise ValueError(f"{file} has no token {end_token}")
            return Tokenizer(
                partial(_build_json_encoder, content), model.get_vocab_size(), end_id
            )
        case ".model":
            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            return Tokenizer(
                partial(_build_sentencepiece_encoder, content),
                model.vocab_size(),
                model.eos_id(),
            )
    raise ValueError(f"Unknown kind of tokenizer file: {file}")


class _CachedBpeEncoder:
    """Byte-level BPE encoder with a per-task cache of encoded words.

    No `SPLIT_PATTERN` match crosses the boundary before a space that is adjacent to a visible ASCII character.
    Texts are split at those boundaries, so concatenating the words' token ids is the same as encoding the full text.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._model = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = flatten_bytes(texts)
        is_visible = (content > 0x20) & (content < 0x7F)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-2] = (content[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = build_string_array(content, boundaries).dictionary_encode()
        get_cached = self._known.get
        encoded = [
            get_cached(word) or self._encode(word)
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids, word_offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return (
            ids.view(np.uint32),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _encode(self, word: str) -> bytes:
        ids = np.array(self._model.encode_ordinary(word), np.uint32).tobytes()
        if (
            len(word) <= _MAX_CACHED_WORD_LENGTH
            and len(self._known) < _MAX_CACHED_WORDS
        ):
            self._known[word] = ids
        return ids


def _build_json_encoder(content: bytes) -> Encoder:
    model = tokenizers.Tokenizer.from_buffer(content)
    model.encode_special_tokens = True
    model.no_truncation()
    model.no_padding()
    return lambda texts: _flatten(
        model.encode(text or "", add_special_tokens=False).ids
        for text in texts.to_pylist()
    )


def _build_sentencepiece_encoder(content: bytes) -> Encoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: _flatten(
        model.encode(text or "") for text in texts.to_pylist()
    )


def _flatten(rows: Iterable[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    arrays = [np.array(row, np.uint32) for row in rows]
    return np.concatenate(arrays), lengths_to_offsets([len(array) for array in arrays])
