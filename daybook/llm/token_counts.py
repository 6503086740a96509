"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word. Dynamic
programming keeps, for each position, the best score and its piece count.
Ties follow the public unigram tokenizers: a later candidate replaces the
best one only if its score is higher, and candidates come in the order of
their start, so of equal paths the one with the longest last piece stays. A
character that no piece matches alone costs the lowest score minus ten and
joins the unknown characters next to it into one token.

Words start at white-space marks, and each is split on its own. Null texts
count as empty and have no tokens.
"""

from __future__ import annotations

import math
import os

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from daybook.llm.common import map_rows, read_documents

MARK = "▁"  # stands for a space and starts every word
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 1_000_000


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Ordinary pieces and scores of a sentencepiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class WordCounts(dict):
    """Pieces per word; a word is split when first asked for."""

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def best(self, word: str) -> tuple[float, int]:
        """Score and piece count of the best split of ``word``."""
        n = len(word)
        if self.single.issuperset(word):
            # No unknown characters. Matches come by end, the longest first.
            top, count = [0.0] + [-math.inf] * n, [0] * (n + 1)
            for end, (length, score) in self.automaton.iter(word):
                start = end + 1 - length
                if (total := top[start] + score) > top[end + 1]:
                    top[end + 1], count[end + 1] = total, count[start] + 1
            return top[n], count[n]
        ending: list[list] = [[] for _ in range(n + 1)]
        alone = [False] * n
        for end, (length, score) in self.automaton.iter(word):
            ending[end + 1].append((end + 1 - length, score))
            alone[end] |= length == 1
        # Per position: best score, piece count, and whether it ends in an unknown.
        paths: list = [(0.0, 0, False)]
        for end in range(1, n + 1):
            found = sorted(ending[end])
            if not alone[end - 1]:
                found.append((end - 1, None))
            top = None
            for start, score in found:
                before, count, after_unknown = paths[start]
                total = before + (self.unknown if score is None else score)
                if top is None or total > top[0]:
                    joins = score is None and after_unknown
                    top = (total, count + (not joins), score is None)
            paths.append(top)
        return paths[n][:2]

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        count = self[word] = self.best(word)[1]
        return count


def count_pieces(counts: WordCounts, text: str) -> int:
    """Tokens of a text, with a mark before it and for each of its spaces."""
    if not text:
        return 0
    first, *rest = text.replace(MARK, " ").split(" ")
    # A text that starts with a space gets no further mark.
    words = ([MARK + first] if first else []) + [MARK + w for w in rest]
    return sum(map(counts.__getitem__, words))


def token_counts(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """doc_id, n_chars and n_tokens per document."""
    def make():
        counts = WordCounts(pieces)
        return lambda i, text: (i, len(text or ""), count_pieces(counts, text or ""))
    return map_rows(docs, ["doc_id", "text"], "doc_id long, n_chars long, n_tokens long", make)


def document_token_counts(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Token count of every document; ``model`` defaults to
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names. Its pieces and
    scores serve as the unigram vocabulary."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(read_documents(spark, data_dir), read_pieces(path))
