"""Counting the tokens of a unigram tokenizer without producing them.

The best segmentation of each distinct word is found by dynamic programming:
an Aho-Corasick automaton lists the vocabulary pieces that end at each place,
and each place keeps the best score and the number of pieces that reach it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenstat.llm.words import from_lists, row_sums, text_slices

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED = 1_000_000


class PieceCounter:
    """Counts the pieces of words under a unigram vocabulary.

    ``scores`` maps pieces to log probabilities. A character that no piece
    covers costs the lowest score less a penalty and falls back to its UTF-8
    bytes, one token each. Of segmentations with equal scores the one whose
    last piece is longest wins, at every place, as in the public tokenizers.
    """

    def __init__(self, scores: dict[str, float]):
        self.matcher = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.matcher.add_word(piece, (len(piece), score))
        self.matcher.make_automaton()
        self.longest = max(map(len, scores))
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def best(self, word: str) -> int:
        """Number of tokens in the best segmentation of ``word``. Scores are kept for as
        many places as the longest piece has characters, however long the word is."""
        size = self.longest + 1
        score, count = [0.0] * size, [0] * size
        matches = self.matcher.iter(word)
        at, match = next(matches, (-1, None))
        for end in range(1, len(word) + 1):
            top, pieces, single, found = -math.inf, 0, False, []
            while at == end - 1:
                found.append(match)
                at, match = next(matches, (-1, None))
            for length, gain in sorted(found, reverse=True):
                single = single or length == 1
                before = (end - length) % size
                if score[before] + gain > top:
                    top, pieces = score[before] + gain, count[before] + 1
            before = (end - 1) % size
            if not single and score[before] + self.unknown > top:
                top = score[before] + self.unknown
                pieces = count[before] + len(word[end - 1].encode())
            score[end % size], count[end % size] = top, pieces
        return count[len(word) % size]

    def count(self, word: str) -> int:
        found = self.known.get(word)
        if found is None:
            found = self.best(SPACE + word)
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            if len(word) < 100:
                self.known[word] = found
        return found

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text. White space becomes the piece mark, which
        begins every word; each further space is a word of the mark alone."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        filled = pc.not_equal(texts, "")
        # A text that begins with a space has its mark already.
        texts = pc.replace_substring_regex(texts, "^ ", "")
        lists = pc.split_pattern(texts, " ")
        words = from_lists(lists)
        counts = np.fromiter(map(self.count, words.distinct.to_pylist()), np.int64, len(words.distinct))
        blanks = pc.list_value_length(lists).to_numpy(zero_copy_only=False) - words.lengths
        total = row_sums(counts[words.index], words.starts) + blanks * self.count("")
        return np.where(filled.to_numpy(zero_copy_only=False), total, 0)


def read_pieces(path: str) -> dict[str, float]:
    """Log probabilities of a SentencePiece vocabulary.

    A unigram model states them. A BPE model states the ranks of its pieces
    (scores 0, -1, -2 and so on); these become probabilities by Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if min(scores.values()) > -1000:
        return scores
    return {piece: -math.log(2.0 - score) for piece, score in scores.items()}


@lru_cache(maxsize=2)
def load_counter(path: str) -> PieceCounter:
    """The counter of a vocabulary file, built once per Python worker."""
    return PieceCounter(read_pieces(path))


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Add column ``out``, the number of unigram tokens of each text.

    ``vocabulary`` is the path of a SentencePiece model, readable on every
    worker. A NULL or empty text has 0 tokens. A column of ``docs`` named
    ``out`` is replaced. The text itself is not returned by the workers: only
    the other columns and the count are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(vocabulary)
        for batch in text_slices(batches, text):
            found = pa.array(counter.count_texts(batch.column(text)), pa.int64())
            rest = batch.drop_columns([text])
            yield pa.RecordBatch.from_arrays([*rest.columns, found], names=[*rest.schema.names, out])

    docs = docs.drop(out)
    return docs.mapInArrow(count, docs.drop(text).withColumn(out, F.lit(0).cast("long")).schema)
