"""Text tokenization using a Hugging Face `tokenizers` JSON file or a SentencePiece model."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"

# Recommended batch size in bytes for `encode_many`: large enough that the texts share most of their words.
SHARED_BYTES = 1 << 22

# SentencePiece's space marker. It cannot distinguish this character from a real space in its input.
_SENTENCEPIECE_SPACE = "\u2581"

# Text that any of SentencePiece's normalizers would change, and that no vocabulary has a piece for.
_PROBE_TEXT = "  A\ufb01\t\u00a0\n\U0010ffff  "

# Bytes that never end a UTF-8 whitespace character, so a space after one of them always follows a word.
_IS_WORD_END_BYTE = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xB0, 0xC0)])

# Distinct words per encoder call. This balances per-call overhead against the slowdown on very long inputs.
_WORDS_PER_CALL = 256

# The regex that the byte-level pre-tokenizer uses to split a text before BPE merges are applied.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that a byte-level vocabulary maps to their own code points. The rest map to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# The `tiktoken` split regex overflows the stack on runs of same-class characters far longer than this.
_LONG_RUN = 10_000


@dataclass(frozen=True)
class Vocabulary:
    """A lossless BPE tokenizer, whose token offsets can be derived from the token `sizes` in bytes.

    It prepends `lead` spaces to non-empty text, and treats the character `space_mark`, if set, as a space.
    If `keeps_words_apart` is true, no token spans a word and the space after it.
    """

    encode: Callable[[str], np.ndarray]
    sizes: np.ndarray
    lead: int = 0
    space_mark: str = ""
    keeps_words_apart: bool = True

    @classmethod
    def of(cls, model_bytes: bytes) -> "Vocabulary":
        """Load a tokenizer from its file contents. Raises `ValueError` unless it is lossless BPE."""
        if model_bytes.startswith(b"{"):
            definition = json.loads(model_bytes)
            if not _is_plain_byte_level(definition):
                raise ValueError("a JSON tokenizer must be plain byte-level BPE")
            vocab = definition["model"]["vocab"]
            sizes = np.bincount(list(vocab.values()), list(map(len, vocab))).astype(
                np.int64
            )
            return cls(make_encoder(model_bytes.decode()), sizes)
        processor = SentencePieceProcessor(model_proto=model_bytes)
        if not _is_lossless_bpe(processor):
            raise ValueError(
                "a SentencePiece model must be BPE with byte fallback and without normalization"
            )
        ids = list(range(len(processor)))
        tokens = [
            piece.replace(_SENTENCEPIECE_SPACE, " ")
            for piece in processor.id_to_piece(ids)
        ]
        sizes = np.where(
            processor.is_byte(ids), 1, [len(token.encode()) for token in tokens]
        )
        return cls(
            processor.encode_as_numpy,
            sizes,
            1,
            _SENTENCEPIECE_SPACE,
            all(" " not in token.lstrip(" ") for token in tokens),
        )

    def spaced(self) -> "Vocabulary":
        """Return a copy that adds a prefix space, or this tokenizer if it already adds one."""
        return (
            self
            if self.lead
            else replace(
                self, encode=lambda text: self.encode(text and f" {text}"), lead=1
            )
        )

    def encode_many(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token ids. If words tokenize independently, each distinct word is encoded only once."""
        if not (len(texts) and self.lead and self.keeps_words_apart):
            return list(map(self.encode, texts.to_pylist()))
        words, text_offsets, last_words = _split_words(texts)
        dict_array = words.dictionary_encode()
        byte_offsets = np.append(
            0, np.cumsum(pc.binary_length(dict_array.dictionary).to_numpy())
        )
        batch_ranges = pairwise([*byte_offsets[:-1:_WORDS_PER_CALL], byte_offsets[-1]])
        word_batches = (
            str(dict_array.dictionary.buffers()[-1][start + 1 : stop], "utf-8")
            for start, stop in batch_ranges
        )
        ids = np.concatenate(
            [np.zeros(0, np.int32), *map(self.encode, word_batches)], dtype=np.int32
        )
        ids_by_word = pa.ListArray.from_arrays(
            self.sizes.take(ids).cumsum().searchsorted(byte_offsets, "right"), ids
        )
        ordered_ids = ids_by_word.take(dict_array.indices)
        prefixes = np.split(
            ordered_ids.values.to_numpy(),
            ordered_ids.offsets.to_numpy()[text_offsets[1:-1]],
        )
        return [
            np.append(prefix, self.encode(last_word))
            for prefix, last_word in zip(prefixes, last_words, strict=True)
        ]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, list[str]]:
    """Return all non-final words with their leading space, each text's offset into them, and each text's last word.

    Last words are kept separate because only they can end in whitespace, which would merge with the next word's space.
    """
    prefixed_texts = [b" " + text for text in texts.cast(pa.binary()).to_pylist()]
    data = np.frombuffer(b"".join(prefixed_texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, prefixed_texts)])
    is_boundary = np.pad((data[1:] == ord(" ")) & _IS_WORD_END_BYTE.take(data[:-1]), 1)
    is_boundary[text_offsets - 1], is_boundary[text_offsets] = False, True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    first_word_indices = word_offsets.searchsorted(text_offsets)
    is_non_final = np.ones(len(words), bool)
    is_non_final[first_word_indices[1:] - 1] = False
    last_words = [word[1:] for word in words.filter(~is_non_final).to_pylist()]
    return (
        words.filter(is_non_final),
        first_word_indices - np.arange(len(first_word_indices)),
        last_words,
    )


def read_model(path: str | None, default_filename: str) -> bytes:
    """Read the tokenizer file at `path`, or `default_filename` in `TOKENIZER_DIR` if no path is given."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], default_filename)
    ).read_bytes()


def read_tokenizer(path: str | None = None) -> str:
    """Read a JSON tokenizer definition, defaulting to the byte-level tokenizer."""
    return read_model(path, DEFAULT_TOKENIZER).decode()


def make_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Build an encoder that returns the same ids as `tokenizers`. Special token strings are encoded as plain text.

    Plain byte-level vocabularies use `tiktoken`, which produces the same ids about four times as fast.
    In that case the Hugging Face tokenizer, which uses far more memory, is only loaded if a text needs it.
    """
    get_hf_tokenizer = cache(partial(_load_hf_tokenizer, definition))
    tiktoken_encoding = _to_tiktoken_encoding(json.loads(definition))

    def encode(text: str) -> np.ndarray:
        if tiktoken_encoding and not _has_long_run(text):
            return tiktoken_encoding.encode_to_numpy(text, disallowed_special=())
        return np.array(
            get_hf_tokenizer().encode(text, add_special_tokens=False).ids, np.uint32
        )

    return encode


def _load_hf_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _is_lossless_bpe(processor: SentencePieceProcessor) -> bool:
    if processor.normalize(_PROBE_TEXT) != f" {_PROBE_TEXT}".replace(
        " ", _SENTENCEPIECE_SPACE
    ) or processor.unk_id() in processor.encode(_PROBE_TEXT):
        return False
    try:
        processor.nbest_encode(_PROBE_TEXT, nbest_size=2)
    except RuntimeError:
        # Only unigram models support n-best encoding.
        return True
    return False


def _is_plain_byte_level(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and definition["normalizer"] is None
        and [
            pre_tokenizer.get(key) for key in ("type", "add_prefix_space", "use_regex")
        ]
        == ["ByteLevel", False, True]
        and all(token["special"] for token in definition["added_tokens"])
    )


def _to_tiktoken_encoding(definition: dict) -> tiktoken.Encoding | None:
    """Convert a tokenizer to a `tiktoken` encoding. Returns None unless it is byte-level BPE with ids in merge order."""
    if not _is_plain_byte_level(definition):
        return None
    model = definition["model"]
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(non_printable_bytes, 256)
    )
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or any(
        chr(code_point) not in model["vocab"] for code_point in byte_decoder
    ):
        return None
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
    return tiktoken.Encoding(
        "corpus", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )


def _has_long_run(text: str) -> bool:
    segments = (
        text[end - _LONG_RUN : end] for end in range(_LONG_RUN, len(text), _LONG_RUN)
    )
    return any(" " not in segment or segment.isspace() for segment in segments)
