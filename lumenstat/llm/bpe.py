"""Byte-pair encoding and decoding of documents, exact and in linear time.

Merging pairs step by step is replaced by a walk over the longest vocabulary
matches. An Aho-Corasick automaton lists the tokens that match at each place
of a word; a token is taken if it may follow the previous one, which a table
of compatible pairs answers, and the walk steps back where none may. The
walk ends in the same tokens as the merges. Decoding looks token ids up in
Arrow's table of string offsets.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lumenstat.llm.words import split_words, text_slices

# Moves a word's last symbol into a range of its own: "o" and "o</w>" differ.
LAST = 0x10000
# Distinct chunks and token pairs remembered per Python worker between slices of texts.
REMEMBERED = 500_000
# Text encoded at once.
SLICE_BYTES = 4 << 20


class WordEncoder:
    """Encodes words (byte-level characters) by a merge table.

    ``vocab`` maps tokens to ids, ``merges`` lists the pairs by rank and
    ``suffix`` marks tokens that end a word.
    """

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        code, self.suffix = self._coder(suffix), suffix
        self.ids = {code(token): i for token, i in vocab.items()}
        self.rank, self.parts = {}, {}
        for rank, (left, right) in enumerate(merges):
            pair = code(left), code(right)
            whole = pair[0] + pair[1]
            if whole in self.parts:
                raise ValueError(f"two merges make the token {left + right!r}")
            self.rank[pair], self.parts[whole] = rank, pair
        self.follows: dict[tuple[str, str], bool] = {}
        self.matcher = ahocorasick.Automaton()
        usable = {token for token in self.ids if len(token) == 1 or self._is_reachable(token)}
        for token in usable:
            self.matcher.add_word(token, token)
        self.matcher.make_automaton()
        self.reach = max(map(len, usable))
        # The next shorter token that begins a token.
        self.shorter = {token: next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in usable), None)
                        for token in usable}

    @staticmethod
    def _coder(suffix: str):
        def code(token: str) -> str:
            if suffix and token.endswith(suffix) and len(token) > len(suffix):
                token = token[:-len(suffix)]
                return token[:-1] + chr(ord(token[-1]) + LAST)
            return token
        return code

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The pieces that stand at one edge of ``token`` while it is merged,
        each with the rank of the merge that takes it in."""
        pieces, taken = [(token, float("inf"))], token
        while taken in self.parts:
            pair = self.parts[taken]
            taken = pair[side]
            pieces.append((taken, self.rank[pair]))
        return pieces

    def _stay_apart(self, left: str, right: str, before: float = float("inf")) -> bool:
        """Whether no merge of rank below ``before`` crosses from ``left`` into
        ``right`` while both are built. Of equal merges the leftmost is first."""
        starts = self._edge(right, 0)
        for a, a_taken in self._edge(left, 1):
            for b, b_taken in starts:
                rank = self.rank.get((a, b))
                if rank is not None and rank < before and rank < a_taken and rank <= b_taken:
                    return False
        return True

    def _is_reachable(self, token: str) -> bool:
        """Whether merging the token's own symbols ends in the token."""
        pair = self.parts.get(token)
        return pair is not None and self._stay_apart(*pair, before=self.rank[pair]) and all(
            len(part) == 1 or self._is_reachable(part) for part in pair)

    def _may_follow(self, left: str, right: str) -> bool:
        pair = left, right
        known = self.follows.get(pair)
        if known is None:
            if len(self.follows) >= REMEMBERED:
                self.follows.clear()
            known = self.follows[pair] = self._stay_apart(left, right)
        return known

    def encode(self, word: str) -> list[int]:
        """Token ids of one word of byte-level characters."""
        symbols = word[:-1] + chr(ord(word[-1]) + LAST) if self.suffix else word
        taken: list[str] = []
        at = 0
        for _, token in self.matcher.iter_long(symbols):
            if taken and not self._may_follow(taken[-1], token):
                taken = self._walk(symbols, taken, at, token)
                break
            taken.append(token)
            at += len(token)
        return [self.ids[token] for token in taken]

    def _longest(self, symbols: str, at: int) -> str:
        return next(self.matcher.iter_long(symbols[at:at + self.reach]))[1]

    def _walk(self, symbols: str, taken: list[str], at: int, token: str | None) -> list[str]:
        """Go on from place ``at``, where ``token`` is the next to try: take the
        longest token that may follow, and step back where none may. The tokens
        before a place are always the same, so a place once left is a dead end."""
        dead = set()
        while at < len(symbols):
            while token is not None:
                end = at + len(token)
                if end not in dead and (not taken or self._may_follow(taken[-1], token)):
                    taken.append(token)
                    at = end
                    token = self._longest(symbols, at) if at < len(symbols) else None
                    break
                token = self.shorter.get(token)
            else:
                dead.add(at)
                token = taken.pop()
                at -= len(token)
        return taken


class TextEncoder:
    """Encodes texts as a tokenizer file prescribes, without the special
    tokens that frame a text. Special tokens written in a text are kept whole."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.words = WordEncoder(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.special else None
        # Where white space is dropped, its chunks are encoded one by one.
        self.drops_space = not self._pieces(" \n\t ")
        self.known: dict[str, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        if self.normalizer is not None:
            text = self.normalizer.normalize_str(text)
        return [piece for piece, _ in self.splitter.pre_tokenize_str(text)]

    def chunk(self, text: str) -> bytes:
        """Ids of a chunk as little-endian 32-bit integers."""
        packed = self.known.get(text)
        if packed is None:
            ids: list[int] = []
            for part in self.special_pattern.split(text) if self.special_pattern else [text]:
                if part in self.special:
                    ids.append(self.special[part])
                elif part:
                    for piece in self._pieces(part):
                        ids += self.words.encode(piece)
            packed = self._remember(text, ids)
        return packed

    def _remember(self, text: str, ids: list[int]) -> bytes:
        packed = array("I", ids).tobytes()
        if len(text) < 100:
            self.known[text] = packed
        return packed

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks that hold no special token, all split in one call.
        If one of them holds white space of its own, they are left to `chunk`."""
        line = " ".join(chunks)
        normal = self.normalizer.normalize_str(line) if self.normalizer is not None else line
        ends = np.cumsum([len(chunk) + 1 for chunk in normal.split(" ")])
        if len(ends) != len(chunks):
            return
        pieces = self.splitter.pre_tokenize_str(normal)
        owner = np.searchsorted(ends, [start for _, (start, _) in pieces], side="right")
        ids: list[list[int]] = [[] for _ in chunks]
        words: dict[str, list[int]] = {}
        for (piece, _), chunk in zip(pieces, owner.tolist()):
            found = words.get(piece)
            if found is None:
                found = words[piece] = self.words.encode(piece)
            ids[chunk] += found
        for chunk, found in zip(chunks, ids):
            self._remember(chunk, found)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, offset of each text)."""
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        if not self.drops_space:
            packed = [self.chunk(text) for text in pc.fill_null(texts, "").to_pylist()]
            return np.frombuffer(b"".join(packed), "<u4"), np.cumsum([0, *(len(p) // 4 for p in packed)])
        words = split_words(texts, lower=False)
        chunks = words.distinct.to_pylist()
        new = [chunk for chunk in chunks if chunk and chunk not in self.known
               and not (self.special_pattern and self.special_pattern.search(chunk))]
        for start in range(0, len(new), 1000):
            self._learn(new[start:start + 1000])
        packed = [self.chunk(text) for text in chunks]
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<u4")))
        ids = lists.take(pa.array(words.index)).flatten().to_numpy()
        return ids, np.concatenate([[0], np.cumsum(np.diff(ends)[words.index])])[words.starts]


@lru_cache(maxsize=2)
def load_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, built once per Python worker."""
    return TextEncoder(path)


@lru_cache(maxsize=2)
def load_tokens(path: str) -> pa.Array:
    """The token of each id of a tokenizer file; unused ids have an empty one."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    by_id = {i: token for token, i in spec["model"]["vocab"].items()}
    by_id |= {token["id"]: token["content"] for token in spec["added_tokens"]}
    return pa.array([by_id.get(i, "") for i in range(max(by_id) + 1)])


def _append(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])


def bpe_encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column ``ids``: each text's token ids, packed as little-endian
    unsigned 32-bit integers, the layout that training readers map into memory.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file, readable on
    every worker. A NULL or empty text has no tokens (an empty value). A column
    of ``docs`` named ``ids`` is replaced.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in text_slices(batches, text, SLICE_BYTES):
            found, starts = encoder.encode(batch.column(text))
            buffers = [None, pa.py_buffer((starts * 4).astype(np.int32)), pa.py_buffer(found.astype("<u4"))]
            yield _append(batch, ids, pa.Array.from_buffers(pa.binary(), batch.num_rows, buffers))

    docs = docs.drop(ids)
    return docs.mapInArrow(encode, docs.withColumn(ids, F.lit(b"").cast("binary")).schema)


def bpe_decode(encoded: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add column ``text``: the tokens of ``ids`` as the tokenizer prints them,
    special tokens included and with a space between tokens where the file
    names no decoder. NULL ids decode to an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load_tokens(tokenizer)
        for batch in text_slices(batches, ids, SLICE_BYTES):
            packed = pc.fill_null(batch.column(ids), b"")
            size = pc.binary_length(packed).to_numpy() // 4
            found = np.frombuffer(b"".join(packed.to_pylist()), "<u4")
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32()),
                                             tokens.take(pa.array(found)))
            yield _append(batch, text, pc.binary_join(lists, " "))

    encoded = encoded.drop(text)
    return encoded.mapInArrow(decode, encoded.withColumn(text, F.lit("")).schema)
