"""A byte-level BPE vocabulary loaded from a Hugging Face ``tokenizers`` JSON file."""

import json
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cohortspark.llm.arrays import list_array, lengths_to_offsets
from cohortspark.llm.bpe_merges import MergeTable, apply_merges

# Pre-tokenizer regex for vocabularies that drop whitespace. Others use the library's built-in one.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalisers whose output is unaffected by splitting the text before a word's leading space.
_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")


class Vocabulary:
    """Tokens and merge rules from a tokenizer file, which is read on the driver.

    Uses the library's normaliser and pre-tokenizer as configured in the file, so Unicode handling
    matches the library exactly. Merging and decoding are implemented here. Truncation, padding and
    the post-processor are not applied.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec)
        model = spec["model"]
        vocab = spec["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = MergeTable(np.array(rules, np.int32).reshape(-1, 3))

        byte_decoder = _build_byte_decoder()
        suffix = model.get("end_of_word_suffix") or ""
        self._symbols = np.zeros((2, ord(max(byte_decoder)) + 1), np.int32)
        for char in byte_decoder:
            self._symbols[:, ord(char)] = vocab[char], vocab[char + suffix]

        # Without a decoder, the library joins the raw tokens with spaces.
        self._separator = b"" if spec["decoder"] else b" "
        pieces = [None] * (max((vocab | self.special).values()) + 1)
        for token, token_id in (vocab | self.special).items():
            is_byte_level = spec["decoder"] and all(
                char in byte_decoder for char in token
            )
            pieces[token_id] = (
                bytes(map(byte_decoder.get, token)) if is_byte_level else token.encode()
            )
        self._pieces = pa.array(pieces, pa.binary())
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._front_end = json.dumps(spec | {"model": empty_model, "added_tokens": []})

    def word_splitter(self, match_special: bool) -> Callable[[str], list[str]]:
        """Return a function that splits text into byte-level words and special tokens.

        Special tokens are marked with a leading space, which is not in the byte-level alphabet.
        """
        tokenizer = Tokenizer.from_str(self._front_end)
        normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            self.special if match_special else (), key=len, reverse=True
        )
        split_special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        ).split

        def split_words(text: str) -> list[str]:
            words = []
            for i, part in enumerate(split_special(text)):
                words += (
                    [f" {part}"]
                    if i % 2
                    else [word for word, _ in split(normalise(part))]
                )
            return words

        return split_words

    def encode_words(self, words: list[str]) -> pa.Array:
        """Encode each word produced by ``word_splitter`` as a list of token ids."""
        special_ids = {
            i: self.special[word[1:]] for i, word in enumerate(words) if word[0] == " "
        }
        masked_words = [" " if word[0] == " " else word for word in words]
        lengths = np.fromiter(map(len, masked_words), np.int64, len(words))
        code_points = np.frombuffer("".join(masked_words).encode("utf-16-le"), "<u2")
        last_indices = lengths_to_offsets(lengths)[1:] - 1
        symbols = self._symbols[0][code_points]
        symbols[last_indices] = self._symbols[1][code_points[last_indices]]
        symbols[last_indices[list(special_ids)]] = list(special_ids.values())
        return list_array(*apply_merges(symbols, lengths, self._merges))

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each id list to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        pieces = self._pieces.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._pieces)))
        )
        if pieces.null_count:
            offsets = lengths_to_offsets(
                pieces.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            pieces = pieces.drop_null()
        joined = pc.binary_join(list_array(pieces, offsets), self._separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _build_byte_decoder() -> dict[str, int]:
    """Map characters to bytes. Visible bytes keep their code point; the rest start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


def _check_supported(spec: dict) -> None:
    """Raise ``ValueError`` for settings under which the library would produce different ids."""
    model = spec["model"]
    normaliser = spec["normalizer"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *split_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    word_split = {"type": "Split", "pattern": {"Regex": _WORD_PATTERN}}
    word_split |= {"behavior": "Removed", "invert": True}
    normaliser_steps = normaliser.get("normalizers", [normaliser]) if normaliser else []
    checks = {
        "model": model.get("type") == "BPE"
        and not any(map(model.get, _UNSUPPORTED_OPTIONS)),
        "normalizer": all(step in _LOCAL_NORMALISERS for step in normaliser_steps),
        "pre_tokenizer": last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and split_steps == ([] if last_step.get("use_regex", True) else [word_split]),
        "decoder": not spec["decoder"] or spec["decoder"]["type"] == "ByteLevel",
        "added_tokens": not any(
            " " in token["content"] or any(map(token.get, _UNSUPPORTED_TOKEN_FLAGS))
            for token in spec["added_tokens"]
        ),
    }
    if unsupported := [
        section for section, is_supported in checks.items() if not is_supported
    ]:
        raise ValueError(
            f"Unsupported settings in the tokenizer's {', '.join(unsupported)}."
        )
