"""Byte-level BPE vocabulary with the token matching and compatibility checks used by dynamic programming encoding."""

import json
import os
from array import array
from functools import lru_cache
from itertools import chain, compress

_DEFAULT_FILE = "byte_bpe_50k.json"


class Vocabulary:
    """A vocabulary parsed from a ``tokenizer.json`` file.

    Tokens are numbered by rank: the 256 bytes first, then the result of each merge in order. ``ids`` and ``sizes``
    are indexed by rank, and ``contents`` by public token id.
    """

    def __init__(self, description: dict) -> None:
        _require_plain_byte_level(description)
        byte_decoder = _bytes_by_symbol()
        id_by_content = {
            bytes(map(byte_decoder.get, name)): id_
            for name, id_ in description["model"]["vocab"].items()
        }
        self.added = {
            token["content"].encode(): token["id"]
            for token in description["added_tokens"]
        }
        self.contents = [b""] * (max(*id_by_content.values(), *self.added.values()) + 1)
        for content, id_ in chain(id_by_content.items(), self.added.items()):
            self.contents[id_] = content

        self.ids = array("i", (id_by_content[bytes([byte])] for byte in range(256)))
        self._lefts = array("i", range(256))
        self._rights = array("i", range(256))
        rank_by_id = {id_: token for token, id_ in enumerate(self.ids)}
        for merge in description["model"]["merges"]:
            pair = [
                bytes(map(byte_decoder.get, part))
                for part in (merge.split() if isinstance(merge, str) else merge)
            ]
            left_id, right_id, merged_id = (
                id_by_content[content] for content in (*pair, b"".join(pair))
            )
            if (
                merged_id in rank_by_id
                or left_id not in rank_by_id
                or right_id not in rank_by_id
            ):
                raise ValueError(
                    "every token must come from exactly one merge, of older tokens"
                )
            rank_by_id[merged_id] = len(self.ids)
            self.ids.append(merged_id)
            self._lefts.append(rank_by_id[left_id])
            self._rights.append(rank_by_id[right_id])
        self.sizes = array("i", (len(self.contents[id_]) for id_ in self.ids))
        self._merged = {
            self._lefts[token] << 32 | self._rights[token]: token
            for token in range(256, len(self.ids))
        }
        self._build_automaton()

    def compatible(
        self, left: int, right: int, rank_limit: float = float("inf")
    ) -> bool:
        """Return whether BPE would encode the two tokens' concatenated bytes without merging across their boundary.

        Repeatedly undoing the latest merge enumerates every pair that is ever adjacent at the boundary. Such a pair
        would have merged if its rank is lower than that of the merge that consumed one of its tokens.
        """
        while self._merged.get(left << 32 | right, rank_limit) >= rank_limit:
            if max(left, right) < 256:
                return True
            if left > right:
                rank_limit, left = left, self._rights[left]
            else:
                # Merges of equal rank are applied left to right.
                rank_limit, right = right + 1, self._lefts[right]
        return False

    def step(self, state: int, byte: int) -> int:
        """Return the automaton's next state, which represents the longest input suffix that is a prefix of a token."""
        while state << 8 | byte not in self._children:
            state = self._fallback[state]
        return self._children[state << 8 | byte]

    def _build_automaton(self) -> None:
        """Build the Aho-Corasick automaton for token matching.

        ``longest[state]`` is the longest token that is a suffix of the input, and ``shorter[token]`` the next longest.
        """
        is_reachable = [True] * 256
        for token, (left, right) in enumerate(
            zip(self._lefts[256:], self._rights[256:]), 256
        ):
            is_reachable.append(
                is_reachable[left]
                and is_reachable[right]
                and self.compatible(left, right, token)
            )
        self._children: dict[int, int] = {}
        self._fallback, self.longest, self.shorter = (
            array("i", [0]),
            array("i", [-1]),
            array("i", [-1]) * len(self.ids),
        )
        # Insert tokens breadth-first, so all shallower states are complete when a new state is created.
        pending, state_by_token, depth = (
            list(compress(range(len(is_reachable)), is_reachable)),
            array("i", [0]) * len(self.ids),
            0,
        )
        while pending:
            for token in pending:
                parent = state_by_token[token]
                byte = self.contents[self.ids[token]][depth]
                state = state_by_token[token] = self._children.setdefault(
                    parent << 8 | byte, len(self.longest)
                )
                if state == len(self.longest):
                    self._fallback.append(
                        self.step(self._fallback[parent], byte) if parent else 0
                    )
                    self.longest.append(self.longest[self._fallback[state]])
                if self.sizes[token] == depth + 1:
                    self.shorter[token], self.longest[state] = (
                        self.longest[state],
                        token,
                    )
            depth += 1
            pending = [token for token in pending if self.sizes[token] > depth]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary in the local file ``path``; by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE),
        encoding="utf-8",
    ) as file:
        return _parse_vocabulary(file.read())


@lru_cache(maxsize=2)
def _parse_vocabulary(description: str) -> Vocabulary:
    return Vocabulary(json.loads(description))


def _bytes_by_symbol() -> dict[str, int]:
    """Map symbols to bytes. Visible Latin-1 characters encode themselves; other bytes use characters from U+0100."""
    non_printable = [
        byte
        for byte in range(256)
        if not chr(byte).isprintable() or chr(byte).isspace()
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in non_printable}
    return printable | {chr(256 + i): byte for i, byte in enumerate(non_printable)}


def _require_plain_byte_level(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or description["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in description["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only byte-level BPE with the standard split pattern and no normalisation is supported"
        )
