"""Token counts under a unigram model, without writing the tokens.

A pre-token's count is the number of pieces in its most probable split.  The
best score up to a position depends only on what comes before it, so
pre-tokens share the work along their common beginnings: they are put into a
trie whose nodes keep the best score and count up to there, and only new nodes
are worked out.

Pieces come from a ranked vocabulary.  Their probabilities follow Zipf's law
by rank, with the single bytes, which every text can fall back to, ranked last.
"""

from __future__ import annotations

import base64
import math
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from rowsmith.llm.bpe import PLAIN_WORD, read_model
from rowsmith.llm.stretches import Remembered, TextMap
from rowsmith.sources.tables import read_table

# Nodes of the trie before it is begun anew, and the longest pre-token that is put into it.
NODES = 600_000
LONGEST = 100


class UnigramCounter:
    """Numbers of pieces in texts; a node of the trie is (children, score, count)."""

    def __init__(self, ranks: str):
        pieces = [base64.b64decode(line.split()[0]) for line in ranks.splitlines() if line]
        pieces.sort(key=lambda piece: len(piece) == 1)
        self.automaton = ahocorasick.Automaton()
        for rank, piece in enumerate(pieces, 1):
            self.automaton.add_word(piece.decode("latin-1"), (len(piece), -math.log(rank)))
        self.automaton.make_automaton()
        self.floor = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.root, self.nodes = ({}, 0.0, 0), 0
        self.map_text = TextMap(self._count_stretch)
        self.pieces = Remembered(lambda text: self.count_piece(text.encode().decode("latin-1")))

    def count(self, text: str | None) -> int:
        return sum(self.map_text(text)) if text else 0

    def _count_stretch(self, stretch: str) -> int:
        if word := PLAIN_WORD.fullmatch(stretch):
            return sum(self.pieces[part] for part in word.groups() if part)
        return sum(self.pieces[stretch[a:b]] for _, (a, b) in self.splitter.pre_tokenize_str(stretch))

    def count_piece(self, piece: str) -> int:
        """Pieces in the best split of one pre-token, given as bytes read as Latin-1; ties go to fewer pieces."""
        if self.nodes > NODES:
            self.root, self.nodes = ({}, 0.0, 0), 0
        node, path = self.root, [self.root]
        shared = 0
        while shared < len(piece) and (child := node[0].get(piece[shared])):
            node = child
            path.append(node)
            shared += 1
        if shared < len(piece):
            endings: list[list[tuple[int, float]]] = [[] for _ in piece]
            for end, found in self.automaton.iter(piece):
                endings[end].append(found)
            for i in range(shared, len(piece)):
                score, count = max((path[i + 1 - size][1] + weight - self.floor, -path[i + 1 - size][2] - 1)
                                   for size, weight in endings[i])
                child = ({}, score, -count)
                if len(piece) <= LONGEST:
                    path[i][0][piece[i]] = child
                    self.nodes += 1
                path.append(child)
        return path[-1][2]


@lru_cache(maxsize=2)
def counter_for(ranks: str) -> UnigramCounter:
    """The counter of a vocabulary, built once per Python worker."""
    return UnigramCounter(ranks)


def count_tokens(docs: DataFrame, ranks: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Add ``out``: the number of tokens of ``text``; 0 for null and empty texts.  An existing ``out`` is replaced."""
    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter = counter_for(ranks)
        return pa.array([counter.count(t.as_py()) for t in texts], pa.int64())

    return docs.withColumn(out, count(F.col(text)))


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document in ``folder``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, read_model(name="byte_bpe_50k.tiktoken")).select("doc_id", "n_tokens")
