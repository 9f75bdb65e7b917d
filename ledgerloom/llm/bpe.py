"""Byte-pair encoding and decoding, by merge rounds over the words of a whole batch.

The symbols of thousands of distinct words lie in one flat array. In each round every word merges
its pair of lowest rank, and ranks are found by binary search over the sorted pair keys. The ids
equal those of the ``tokenizers`` library without added special tokens, truncation or padding.

A column of ids is binary: unsigned 32-bit integers, little-endian, as data loaders read them.
"""

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer

from ledgerloom.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    expand_spans,
    find_run_offsets,
    slices_by_size,
)
from ledgerloom.llm.tasks import LARGE_BATCH_BYTES, apply_batched_udf, sanitize_text

ID_TYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "word_bpe_49k.json"
SYMBOLS_PER_ARRAY = 2**17

# The tokenizer settings that lower the text, drop its white space and split it into runs of
# letters, single digits and runs of other signs.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Text that those settings split by the kind of each byte alone: printable ASCII without the
# apostrophe and "<", and Latin, Greek, Cyrillic and Han letters that no Unicode version changes.
_PLAIN_TEXT_PATTERN = r"^[!-&(-;=-~À-ÖØ-öø-įı-žΑ-ΡΣ-Ωά-ώЀ-џ一-龥]*$"
_SIGN, _LETTER, _DIGIT = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _LETTER
            if byte > 127 or chr(byte).isalpha()
            else _DIGIT if chr(byte).isdigit() else _SIGN
        )
        for byte in range(256)
    ],
    np.uint8,
)


def _build_byte_alphabet() -> list[str]:
    """The character that stands for each byte: itself if it is visible, else the next free one."""
    free = iter(range(256, 512))
    return [
        c if c.isprintable() and c != " " else chr(next(free))
        for c in map(chr, range(256))
    ]


@dataclass(frozen=True)
class MergeTable:
    """The merges of a vocabulary. ``gap`` is the first number that is no token's id."""

    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_by_rank: np.ndarray
    gap: int

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]], gap: int) -> "MergeTable":
        """The table of some (left, right, merged) ids, given in the order of their ranks."""
        left, right, merged = np.array(merges, np.int64).T
        ranks = np.arange(len(merges))
        made_at = np.full(gap, -1)
        np.maximum.at(made_at, merged, ranks)
        # Otherwise merging all occurrences of a pair at once would differ from one at a time.
        if (np.maximum(made_at[left], made_at[right]) >= ranks).any():
            raise ValueError("a merge uses a token that a later merge makes")
        keys = left * (gap + 1) + right
        order = np.argsort(keys)
        return cls(keys[order], order.astype(np.int32), merged.astype(np.int32), gap)

    @property
    def no_rank(self) -> int:
        """The rank of a pair that does not merge. It is above all others."""
        return len(self.pair_keys)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols. Each distinct pair is searched once."""
        pairs = pc.dictionary_encode(left.astype(np.int64) * (self.gap + 1) + right)
        keys = pairs.dictionary.to_numpy()
        places = np.minimum(np.searchsorted(self.pair_keys, keys), self.no_rank - 1)
        found = np.where(
            self.pair_keys[places] == keys, self.pair_ranks[places], self.no_rank
        )
        return found.take(pairs.indices.to_numpy())

    def apply(self, words: Ragged) -> Ragged:
        """The tokens of each row of symbols."""
        rows = np.arange(len(words))
        parts = slices_by_size(words.lengths, SYMBOLS_PER_ARRAY)
        return Ragged.stack(
            [self._merge(words.take(rows[part])) for part in parts] or [words]
        )

    def _merge(self, words: Ragged) -> Ragged:
        # A gap after each word keeps pairs from reaching into the next.
        symbols = words.followed_by(self.gap).values
        ranks = self.ranks(symbols, np.roll(symbols, -1))
        open_words = np.arange(len(words))
        done_words = []
        done_symbols = []
        while len(open_words):
            ends = np.flatnonzero(symbols == self.gap) + 1
            lengths = np.diff(ends, prepend=0)
            lowest = np.minimum.reduceat(ranks, ends - lengths)
            wanted = np.repeat(lowest, lengths)
            done = lowest == self.no_rank
            stays = wanted != self.no_rank
            done_words.append(open_words[done])
            done_symbols.append(
                Ragged(symbols[~stays], lengths_to_offsets(lengths[done]))
            )

            pairs = _drop_overlapping_pairs(np.flatnonzero((ranks == wanted) & stays))
            symbols[pairs] = merged = self.merged_by_rank[ranks[pairs]]
            ranks[pairs] = self.ranks(merged, symbols[pairs + 2])
            ranks[pairs - 1] = self.ranks(symbols[pairs - 1], merged)
            stays[pairs + 1] = False
            remaining = np.flatnonzero(stays)
            symbols = symbols[remaining]
            ranks = ranks[remaining]
            open_words = open_words[~done]
        tokens = Ragged.stack(done_symbols)
        return tokens.where(tokens.values != self.gap).take(
            np.argsort(np.concatenate(done_words))
        )


def _drop_overlapping_pairs(pairs: np.ndarray) -> np.ndarray:
    """Of pairs at consecutive positions, as in "aaaa", every second one from the left."""
    if not (np.diff(pairs) == 1).any():
        return pairs
    lengths = np.diff(find_run_offsets(pairs - np.arange(len(pairs))))
    return pairs[expand_spans(np.zeros_like(lengths), lengths) % 2 == 0]


class BytePairCodec:
    """Encodes and decodes with a byte-level BPE vocabulary in the JSON form of ``tokenizers``.

    ``path`` defaults to ``DEFAULT_VOCABULARY`` in the folder that ``TOKENIZER_DIR`` names. Only
    the process that makes the codec reads the file.
    """

    def __init__(self, path: str | Path | None = None):
        source = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        settings = json.loads(source.read_text(encoding="utf-8"))
        _validate_tokenizer_config(settings)
        model = settings["model"]
        vocabulary = settings["model"]["vocab"]
        self._added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        by_id = {number: token for token, number in (vocabulary | self._added).items()}
        self.size = max(by_id) + 1
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable.of(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges],
            self.size,
        )

        alphabet = _build_byte_alphabet()
        suffix = model["end_of_word_suffix"] or ""
        self._byte_of = {character: byte for byte, character in enumerate(alphabet)}
        self._inner_ids = np.array([vocabulary[c] for c in alphabet], np.int32)
        self._final_ids = np.array([vocabulary[c + suffix] for c in alphabet], np.int32)

        no_tokens = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        splitter = Tokenizer.from_str(json.dumps(settings | no_tokens))
        self._normalizer = splitter.normalizer
        self._pre_tokenizer = splitter.pre_tokenizer
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._drops_white_space = (
            (settings["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and settings["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and all(re.fullmatch(r"<\S*", token) for token in self._added)
        )

        self._decodes_bytes = settings["decoder"] is not None
        spell = self._bytes_of if self._decodes_bytes else str.encode
        self._spellings = pa.array(
            [spell(by_id.get(n, "")) for n in range(self.size)], pa.binary()
        )

    def encode(self, text: Column | str) -> Column:
        """The ids of a whole text. A null or empty text has none."""

        def encode_packed(texts: pa.Array) -> pa.Array:
            return self.encode_batch(texts).to_binary()

        return apply_batched_udf(
            encode_packed, sanitize_text(text), "binary", LARGE_BATCH_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """The text of some ids, special tokens included. Null gives the empty text.

        Ids that the vocabulary lacks are skipped. A vocabulary without a decoder gives its tokens
        as they are spelled there, with a space between them.
        """
        return apply_batched_udf(self.decode_batch, coalesce(ids, lit(b"")), "string")

    def encode_batch(self, texts: pa.Array) -> Ragged:
        """The ids of each text, within a task."""
        if self._drops_white_space:
            chunks = pc.ascii_split_whitespace(texts)
            distinct = chunks.values.dictionary_encode()
            ids = self._encode_chunks(distinct.dictionary).take(
                distinct.indices.to_numpy()
            )
            ids = ids.joined(chunks.offsets.to_numpy())
        else:
            ids = self._encode_any(texts.to_pylist())
        return ids.holding(ids.values.astype(ID_TYPE))

    def decode_batch(self, packed_ids: pa.Array) -> pa.Array:
        """The text of each row of ids, within a task."""
        ids = Ragged.from_arrow(packed_ids, ID_TYPE)
        ids = ids.where(ids.values < self.size)
        tokens = pa.LargeListArray.from_arrays(
            ids.offsets, self._spellings.take(ids.values)
        )
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        rows = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([row.decode(errors="replace") for row in rows], pa.string())

    def _encode_chunks(self, chunks: pa.Array) -> Ragged:
        """The ids of texts without ASCII white space."""
        plain = pc.match_substring_regex(chunks, _PLAIN_TEXT_PATTERN).to_numpy(
            zero_copy_only=False
        )
        ids = Ragged.stack(
            [
                self._encode_plain(chunks.filter(plain)),
                self._encode_any(chunks.filter(~plain).to_pylist()),
            ]
        )
        return ids.take(
            np.where(plain, plain.cumsum(), plain.sum() + (~plain).cumsum()) - 1
        )

    def _encode_plain(self, chunks: pa.Array) -> Ragged:
        """The ids of texts that match ``_PLAIN_TEXT``, split into words by array operations."""
        text = Ragged.from_arrow(pc.utf8_lower(chunks))
        kinds = _BYTE_CLASSES.take(text.values)
        opens_word = np.ones(len(kinds) + 1, bool)
        opens_word[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT)
        opens_word[text.offsets] = True
        words = Ragged(text.values, np.flatnonzero(opens_word))
        ids = self._encode_words(words.to_binary())
        return ids.joined(np.searchsorted(words.offsets, text.offsets))

    def _encode_any(self, texts: list[str]) -> Ragged:
        """The ids of any texts, split into words by the vocabulary's own normalizer and pattern."""
        words = []
        added_at = []
        added_ids = []
        text_offsets = [0]
        for text in texts:
            for part in self._added_pattern.split(text):
                if part in self._added:
                    added_at.append(len(words))
                    added_ids.append(self._added[part])
                    # One byte gives one id, which is then overwritten.
                    words.append(b"?")
                elif part:
                    normal = (
                        self._normalizer.normalize_str(part)
                        if self._normalizer
                        else part
                    )
                    pieces = self._pre_tokenizer.pre_tokenize_str(normal)
                    words.extend(self._bytes_of(piece) for piece, _ in pieces)
            text_offsets.append(len(words))
        ids = self._encode_words(pa.array(words, pa.binary()))
        ids.values[ids.offsets[added_at]] = added_ids
        return ids.joined(np.array(text_offsets))

    def _encode_words(self, words: pa.Array) -> Ragged:
        distinct = words.dictionary_encode()
        spelled = Ragged.from_arrow(distinct.dictionary)
        symbols = self._inner_ids.take(spelled.values)
        last = spelled.offsets[1:] - 1
        symbols[last] = self._final_ids.take(spelled.values[last])
        return self._merges.apply(spelled.holding(symbols)).take(
            distinct.indices.to_numpy()
        )

    def _bytes_of(self, token: str) -> bytes:
        try:
            return bytes(map(self._byte_of.__getitem__, token))
        except KeyError:
            # An added token need not be written in the byte alphabet.
            return token.encode()


def _validate_tokenizer_config(settings: dict) -> None:
    model = settings["model"]
    splitters = settings["pre_tokenizer"] or {}
    model_rules = ("dropout", "continuing_subword_prefix", "ignore_merges")
    special_rules = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(model.get(name) for name in model_rules)
        or splitters.get("pretokenizers", [splitters])[-1].get("type") != "ByteLevel"
        or (settings["decoder"] and settings["decoder"]["type"] != "ByteLevel")
        or any(
            token[rule] for token in settings["added_tokens"] for rule in special_rules
        )
    ):
        raise ValueError("only byte-level BPE with plain added tokens is supported")
