"""A token-level chat template, and a codec that uses it to encode and decode conversations."""

import base64
import os
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in the length of an unbroken run, so long texts are encoded in chunks. Where possible, a
# chunk ends before a word's leading space, which is also a pre-tokenization boundary.
TEXT_CHUNK_PATTERN = re.compile(r".{1,4096}(?:\Z|(?= \S))|.{1,4096}", re.DOTALL)

Turn = tuple[str, str]


def load_tokenizer(ranks_file: str | None = None) -> tiktoken.Encoding:
    """Load a byte-level BPE tokenizer from a merge ranks file, by default ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``."""
    path = Path(ranks_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        path.stem, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format, each of which gets a reserved token id.

    A sequence begins with ``start``. Each turn's text is wrapped in the two ``markers`` of its role. A role without
    markers is encoded by name, between the first two ``other_markers``. The loss mask covers the text of
    ``trained_role`` turns, and also their closing marker if ``train_on_close`` is set.
    """

    start: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANSWER]", "</s>"),
        }
    )
    other_markers: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    trained_role: str = "assistant"
    train_on_close: bool = False

    def __post_init__(self):
        controls = self.controls
        suffix_chars = "".join(control[1:] for control in controls)
        if min(map(len, controls)) < 2 or len(set(controls)) < len(controls):
            raise ValueError(
                "control strings must differ and have two or more characters"
            )
        if "\\" in "".join(controls) or any(
            control[0] in suffix_chars for control in controls
        ):
            raise ValueError(
                "a backslash, or a first character further inside a control string, cannot be escaped"
            )

    @property
    def controls(self) -> list[str]:
        """All control strings, in token id order."""
        return [
            self.start,
            *(marker for pair in self.markers.values() for marker in pair),
            *self.other_markers,
        ]


class ChatCodec:
    """Encode and decode conversations with a template and a tokenizer. Reserved ids start after the vocabulary."""

    def __init__(self, template: ChatTemplate, tokenizer: tiktoken.Encoding):
        self.template = template
        self.tokenizer = tokenizer
        self.controls = dict(enumerate(template.controls, tokenizer.n_vocab))
        self.ids = {control: token for token, control in self.controls.items()}
        self.roles = {opener: role for role, (opener, _) in template.markers.items()}
        lookarounds = "|".join(
            rf"(?<={re.escape(control[0])})(?=\\*+{re.escape(control[1:])})"
            for control in self.ids
        )
        first_chars = re.escape("".join({control[0] for control in self.ids}))
        self._to_escape = re.compile(f"([{first_chars}])(?:{lookarounds})")
        self._escaped = re.compile(rf"([{first_chars}])(?:{lookarounds})\\")

    def escape(self, text: str) -> str:
        """Insert a backslash after the first character of every control string, including already escaped ones."""
        return self._to_escape.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        return self._escaped.sub(r"\1", text)

    def _encode(self, text: str) -> list[int]:
        return [
            token
            for chunk in TEXT_CHUNK_PATTERN.findall(self.escape(text))
            for token in self.tokenizer.encode_ordinary(chunk)
        ]

    def _decode(self, tokens: np.ndarray) -> str:
        return self.tokenizer.decode(tokens.tolist(), errors="strict")

    def assemble(self, turns: Sequence[Turn]) -> tuple[np.ndarray, np.ndarray]:
        """Encode turns as token ids and a loss mask. Segments are encoded separately, so no token spans two."""
        template, segments, loss_segments = (
            self.template,
            [[self.ids[self.template.start]]],
            [],
        )
        for role, text in turns:
            if role not in template.markers:
                segments += [[self.ids[template.other_markers[0]]], self._encode(role)]
            opener, closer = template.markers.get(role, template.other_markers[1:])
            if role == template.trained_role:
                loss_segments.append(len(segments) + 1)
            segments += [[self.ids[opener]], self._encode(text), [self.ids[closer]]]

        offsets = np.cumsum([0, *map(len, segments)])
        loss_indices = np.array(loss_segments, int)
        mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
        mask_deltas[offsets[loss_indices]] += 1
        mask_deltas[offsets[loss_indices + 1 + template.train_on_close]] -= 1
        tokens = np.array(
            [token for segment in segments for token in segment], np.int32
        )
        return tokens, np.cumsum(mask_deltas[:-1]) > 0

    def read(self, tokens: np.ndarray, mask: np.ndarray) -> tuple[str, list[Turn], str]:
        """Decode token ids into the formatted text, the turns, and the unescaped text selected by the loss mask."""
        formatted_parts = []
        turns = []
        loss_parts = []
        custom_role = ""
        role_opener, role_closer, _ = self.template.other_markers
        for start, stop in pairwise(
            [*np.flatnonzero(tokens >= self.tokenizer.n_vocab), len(tokens)]
        ):
            control = self.controls[tokens[start]]
            content_ids = tokens[start + 1 : stop]
            content = self._decode(content_ids)
            formatted_parts += [control, content]
            loss_parts += [
                control * bool(mask[start]),
                self.unescape(self._decode(content_ids[mask[start + 1 : stop]])),
            ]
            if control == role_opener:
                custom_role = self.unescape(content)
            elif control == role_closer or control in self.roles:
                turns.append(
                    (self.roles.get(control, custom_role), self.unescape(content))
                )
        return "".join(formatted_parts), turns, "".join(loss_parts)
