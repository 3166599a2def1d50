"""Load a byte-level BPE vocabulary from a ``tokenizers`` JSON file into flat lookup tables."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from tenderlake.llm.pretokenizer import character_classes


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables, with tokens indexed by ID and merges by rank."""

    spellings: pa.Array  # byte sequence of each token
    byte_ids: np.ndarray  # token ID of each single byte
    merges: np.ndarray  # (left, right, merged) token IDs for each rank
    added: dict[
        bytes, int
    ]  # added tokens, extracted from the text before any other processing
    trie_edges: (
        np.ndarray
    )  # 256 * node + byte; edge i leads to node i + 1, and node 0 is the root
    trie_tokens: np.ndarray  # ID of the token that each edge completes, or -1
    classes: np.ndarray  # character class of each code point


def _byte_symbols() -> list[str]:
    """Return the byte-to-Unicode mapping: printable non-space bytes map to themselves, the rest to 256 onwards."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normaliser, prefix, suffix, dropout or stripping"
        )


def load_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary on the driver. Each merged token must come from exactly one merge of earlier tokens."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _require_plain_byte_level(config)
    token_ids = config["model"]["vocab"]
    symbols = _byte_symbols()
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = [
        (token_ids[left], token_ids[right], token_ids[left + right])
        for left, right in pairs
    ]

    bytes_by_id = {
        token_ids[symbol]: bytes([byte]) for byte, symbol in enumerate(symbols)
    }
    for left, right, merged in merges:
        if merged in bytes_by_id or left not in bytes_by_id or right not in bytes_by_id:
            raise ValueError(
                f"Token {merged} does not come from exactly one merge of earlier tokens"
            )
        bytes_by_id[merged] = bytes_by_id[left] + bytes_by_id[right]

    transitions: dict[int, int] = {}
    token_id_by_node = {}
    for token_id, token_bytes in bytes_by_id.items():
        node = 0
        for byte in token_bytes:
            node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
        token_id_by_node[node] = token_id

    added_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    bytes_by_id |= {
        token_id: token_bytes for token_bytes, token_id in added_tokens.items()
    }
    return Vocabulary(
        spellings=pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 1)
            ],
            pa.large_binary(),
        ),
        byte_ids=np.array([token_ids[symbol] for symbol in symbols]),
        merges=np.array(merges, np.int32).reshape(-1, 3),
        added=added_tokens,
        trie_edges=np.array(list(transitions), np.int64),
        trie_tokens=np.array(
            [token_id_by_node.get(node, -1) for node in transitions.values()], np.int32
        ),
        classes=character_classes(),
    )
