"""Token ids of many texts at once.

Byte-level BPE never merges across a space that leads a word. A slice of texts is
therefore cut at such spaces, every distinct piece is encoded once, and the ids are
copied to all places of the piece. Pieces are remembered from slice to slice.
"""

from __future__ import annotations

import json
import os

import numpy as np

from panelkit.llm.textbytes import span_hashes

#: Distinct pieces kept between slices; beyond it the memory starts anew, at no loss but time.
REMEMBERED = 2_000_000

#: The split pattern of the byte-level pre-tokenizer.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# First bytes of characters that are surely not white space. C2 and E1 to E3 also
# begin Unicode spaces, so no cut is made before them.
_STARTS_WORD = np.zeros(256, dtype=bool)
_STARTS_WORD[0x21:0x7F] = True
_STARTS_WORD[0xC3:0xF5] = True
_STARTS_WORD[0xE1:0xE4] = False


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``starts[i] : starts[i] + lengths[i]``, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable character; this maps it back."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder:
    """Encodes slices of texts with the tokenizer of a JSON definition."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        self._forget()
        model, splitter = parsed["model"], parsed.get("pre_tokenizer") or {}
        self._words = None
        ids = model.get("vocab", {}) if isinstance(model.get("vocab"), dict) else {}
        merged = [ids.get("".join(m.split(" ") if isinstance(m, str) else m), -1) for m in model.get("merges", [])]
        plain = (model.get("type") == "BPE" and splitter.get("type") == "ByteLevel" and splitter.get("use_regex")
                 and not splitter.get("add_prefix_space") and not parsed.get("normalizer")
                 and not model.get("ignore_merges") and all(a < b for a, b in zip([255, *merged], merged))
                 and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in parsed["added_tokens"]))
        if plain:
            import tiktoken

            symbols = _byte_of_symbol()
            special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
            ranks = {bytes(symbols[c] for c in token): k for token, k in ids.items() if token not in special}
            self._words = tiktoken.Encoding("corpus", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)
            self._sizes = np.zeros(max([*ranks.values(), *special.values()]) + 1, dtype=np.int64)
            for token, k in [*ranks.items(), *((s.encode(), k) for s, k in special.items())]:
                self._sizes[k] = len(token)
        else:
            from tokenizers import Tokenizer

            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self._whole = Tokenizer.from_str(definition)

    def _encode(self, raw: bytes) -> np.ndarray:
        return np.array(self._words.encode(raw.decode(), allowed_special="all"), dtype=np.uint32)

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._counts = self._places = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, data: np.ndarray, values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Encode the pieces not met before; returns where each of ``values`` is remembered."""
        if len(self._known) > REMEMBERED:
            self._forget()
        new = np.ones(len(values), dtype=bool)
        if len(self._known):
            near = np.minimum(np.searchsorted(self._known, values), len(self._known) - 1)
            new = self._known[near] != values
        begin, size = begin[new], (end - begin)[new]

        # Pieces led by a space may stand one after the other; the few others may not.
        led = (data[begin] == 32) & _STARTS_WORD[data[np.minimum(begin + 1, len(data) - 1)]]
        together = self._encode(data[ragged(begin[led], size[led])].tobytes())
        upto = np.searchsorted(np.cumsum(self._sizes[together]), np.cumsum(size[led])) + 1
        alone = [self._encode(data[a:a + n].tobytes()) for a, n in zip(begin[~led], size[~led])]
        counts, places = np.zeros(len(begin), np.int64), np.zeros(len(begin), np.int64)
        counts[led] = np.diff(upto, prepend=0)
        counts[~led] = [len(a) for a in alone]
        places[led] = upto - counts[led]
        places[~led] = len(together) + np.cumsum(counts[~led]) - counts[~led]

        into = np.searchsorted(self._known, values[new])
        self._known = np.insert(self._known, into, values[new])
        self._counts = np.insert(self._counts, into, counts)
        self._places = np.insert(self._places, into, places + len(self._ids))
        self._ids = np.concatenate([self._ids, together, *alone])
        return np.searchsorted(self._known, values)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, one after the other, and each text's bounds in them.

        Bytes that are not UTF-8 are read as the replacement character.
        """
        try:
            data.tobytes().decode()
        except UnicodeDecodeError:
            texts = [data[a:b].tobytes().decode("utf-8", "replace").encode() for a, b in zip(offsets[:-1], offsets[1:])]
            data = np.frombuffer(b"".join(texts), np.uint8)
            offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        if self._words is None:
            raw = data.tobytes()
            found = self._whole.encode_batch_fast([raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])],
                                                  add_special_tokens=False)
            bounds = np.concatenate([[0], np.cumsum([len(e.ids) for e in found])]).astype(np.int64)
            return np.array([i for e in found for i in e.ids], dtype=np.uint32), bounds
        if len(data) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)

        opens = np.zeros(len(data) + 1, dtype=bool)
        opens[:len(data) - 1] = (data[:-1] == 32) & _STARTS_WORD[data[1:]]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        opens[inner - 1] = False
        opens[offsets] = True
        starts = np.flatnonzero(opens[:-1])
        ends = np.append(starts[1:], len(data))
        values, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = self._learn(data, values, starts[first], ends[first])[which]

        per_piece = self._counts[at]
        bounds = np.concatenate([[0], np.cumsum(per_piece)])[np.searchsorted(starts, offsets)]
        return self._ids[ragged(self._places[at], per_piece)], bounds
