"""Encode texts with the ``tokenizers`` library, caching token ids for repeated words."""

import json
import re
import struct

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from drillbook.llm.words import iter_text_chunks

# Pre-tokenizers that treat whitespace only as a delimiter, and normalizers that never use context across it.
_WHITESPACE_PRE_TOKENIZERS = {"Whitespace", "WhitespaceSplit", "BertPreTokenizer"}
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_LOCAL_NORMALIZERS = {
    "NFC",
    "NFD",
    "NFKC",
    "NFKD",
    "Lowercase",
    "StripAccents",
    "BertNormalizer",
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

_WORD_CACHE_SIZE = 170_000
_MAX_CACHED_WORD_LENGTH = 24

# Letters that normalize independently of each other, and punctuation that commonly follows a word.
_LETTERS = re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", bytes(range(256)).decode("latin-1"))
_PUNCTUATION = '.,;:!?)"#$%&*'


def encodes_words_independently(config: dict) -> bool:
    """Return whether encoding word by word is known to produce the same token ids as encoding the full text."""
    normalizer = config.get("normalizer")
    pre_tokenizer = config.get("pre_tokenizer") or {}
    normalizer_steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    uses_word_pattern = (
        first.get("pattern"),
        first.get("behavior"),
        first.get("invert"),
    ) == (_WORD_PATTERN, "Removed", True)
    return (
        (uses_word_pattern or first.get("type") in _WHITESPACE_PRE_TOKENIZERS)
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in rest
        )
        and all(
            step["type"] in _LOCAL_NORMALIZERS or step == _COLLAPSE_WHITESPACE
            for step in normalizer_steps
        )
        and all(
            re.fullmatch(r"[<\[]\S*", token["content"], re.ASCII)
            for token in config.get("added_tokens", [])
        )
        and not config["model"].get("dropout")
    )


class Encoder:
    """Encodes texts as little-endian uint32 token ids, without special tokens, padding or truncation.

    If the tokenizer satisfies ``encodes_words_independently``, token ids are stored in a bounded per-word cache.
    Uncached words of Latin letters go directly to the tokenizer's model, with a precomputed character map
    replacing normalization and pre-tokenization. This produces the same ids several times faster. Other
    tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = encodes_words_independently(json.loads(tokenizer_json))
        self._known: dict[str, bytes] = {}

        char_map = {
            letter: pre_tokens[0]
            for letter in _LETTERS
            if len(pre_tokens := self._pieces(letter)) == 1
        }
        punctuation = [
            char
            for char in _PUNCTUATION
            if self._pieces(f"a{char}") == self._pieces(f"a {char}")
        ]
        self._spellings = str.maketrans(char_map)
        self._plain_word = (
            re.compile(f"([{''.join(char_map)}]+)([ {''.join(punctuation)}]*)")
            if self._by_word
            else None
        )

    def __call__(self, texts: pa.StringArray) -> list[bytes]:
        if not self._by_word:
            return list(map(self._encode, texts.to_pylist()))
        if len(texts) != 1:
            return self._encode_by_word(texts)
        chunks = (
            pa.array([chunk], pa.string())
            for chunk in iter_text_chunks(texts.cast(pa.binary())[0].as_py())
        )
        return [b"".join(self._encode_by_word(chunk)[0] for chunk in chunks)]

    def _encode_by_word(self, texts: pa.StringArray) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = [
            cached or self._encode_word(word)
            for word, cached in zip(unique_words, map(self._known.get, unique_words))
        ]
        ids_per_text = pa.ListArray.from_arrays(
            words.offsets, pa.array(ids, pa.binary()).take(dict_encoded.indices)
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into the inputs for the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer is not None else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer is not None
            else [text]
        )

    def _encode_word(self, word: str) -> bytes:
        match = self._plain_word.fullmatch(word)
        if not match:
            ids = self._encode(word)
        elif match[2]:
            ids = b"".join(
                self._known.get(part) or self._encode_word(part)
                for part in match.groups()
            )
        else:
            ids = _pack_ids(
                [
                    token.id
                    for token in self._tokenizer.model.tokenize(
                        word.translate(self._spellings)
                    )
                ]
            )
        if len(self._known) < _WORD_CACHE_SIZE and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._known[word] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
