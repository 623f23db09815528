"""Encoding text into subword pieces and decoding it again without loss.

The encoder finds the most likely split into vocabulary pieces (a unigram model)
with the Viterbi algorithm over a double-array trie. Characters outside the
vocabulary become byte pieces. A space is part of the piece that follows it.
"""

from __future__ import annotations

import math
import os
import re
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrkit.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Words remembered per Python worker, and the longest one worth remembering.
CACHED_WORDS, CACHED_LENGTH = 600_000, 40


def read_pieces(model_file: str) -> tuple[list[str], list[float]]:
    """Pieces of a SentencePiece model with log probabilities.

    The public models at hand store merge ranks as scores. By Zipf's law, the piece
    of rank r has a probability proportional to 1 / r.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.vocab_size()
    pieces = [model.id_to_piece(i) for i in range(size)]
    order = sorted(range(size), key=lambda i: -model.get_score(i))
    total = math.log(sum(1 / r for r in range(1, size + 1)))
    scores = [0.0] * size
    for rank, i in enumerate(order, 1):
        scores[i] = -math.log(rank) - total
    return pieces, scores


class DoubleArrayTrie:
    """Pieces as transitions ``base[state] + code`` whose ``check`` entry names the state they come from."""

    def __init__(self, pieces: dict[str, int]):
        self.codes = {c: i for i, c in enumerate(sorted(set("".join(pieces))), 1)}
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for piece, number in pieces.items():
            node = 0
            for char in piece:
                code = self.codes[char]
                if code not in children[node]:
                    children[node][code] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][code]
            ends[node] = number
        room = len(children) + 2 * len(self.codes) + 2
        base, check, value = [0] * room, [-1] * room, [-1] * room
        free, slots, todo = 1, {0: 0}, [0]
        for node in todo:
            wanted = sorted(children[node])
            if not wanted:
                continue
            while check[free] >= 0:
                free += 1
            start = max(free - wanted[0], 0)
            while any(check[start + code] >= 0 for code in wanted):
                start += 1
                if start + len(self.codes) + 1 >= len(check):
                    for array, fill in ((base, 0), (check, -1), (value, -1)):
                        array.extend([fill] * room)
            base[slots[node]] = start
            for code in wanted:
                child = children[node][code]
                slots[child] = start + code
                check[start + code], value[start + code] = slots[node], ends[child]
                todo.append(child)
        check.extend([-1] * (len(self.codes) + 1))
        self.base, self.check, self.value = base, check, value


class KnownWords(dict):
    """Splits found so far. A new word is encoded when it is first asked for."""

    def __init__(self, codec: PieceCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, word: str) -> tuple[int, ...]:
        split = self.codec.best_split(word)
        if len(word) <= CACHED_LENGTH:
            self[word] = split
        return split


class PieceCodec:
    """Encodes and decodes texts with one vocabulary. Every text decodes to itself."""

    def __init__(self, pieces: list[str], scores: list[float]):
        self.byte_ids = [pieces.index(f"<0x{b:02X}>") for b in range(256)]
        special = set(self.byte_ids) | {i for i, p in enumerate(pieces) if re.fullmatch(r"</?\w+>", p)}
        # in the trie, pieces hold spaces; a marker character in a text is then spelled out in bytes
        plain = {p.replace(MARKER, " "): i for i, p in enumerate(pieces) if i not in special}
        self.trie, self.scores = DoubleArrayTrie(plain), scores
        self.fallback = min(scores) - 5
        self.surface = [p.replace(MARKER, " ").encode() for p in pieces]
        for byte, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([byte])
        # where no piece runs on into a space or line break, each word can be encoded alone
        alone = not any(" " in p.lstrip(" ") or "\n" in p[1:] or "\n" in p[:-1] for p in plain)
        self.words = re.compile(r"\n| +[^ \n]*|[^ \n]+" if alone else r"(?s).+")
        self.known = KnownWords(self)

    def best_split(self, word: str) -> tuple[int, ...]:
        """Piece ids of the most likely split; of equally likely ones, the one with the longest last pieces."""
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.scores
        codes = [self.trie.codes.get(c, 0) for c in word]
        size = len(codes)
        best, back = [0.0] + [-math.inf] * size, [(0, -1)] * (size + 1)
        for at in range(size):
            score, state, end = best[at], 0, at
            while end < size and codes[end]:
                following = base[state] + codes[end]
                if check[following] != state:
                    break
                state, end = following, end + 1
                piece = value[state]
                if piece >= 0 and score + scores[piece] > best[end]:
                    best[end], back[end] = score + scores[piece], (at, piece)
            if score + self.fallback > best[at + 1]:
                best[at + 1], back[at + 1] = score + self.fallback, (at, -1)
        out: list[int] = []
        while size:
            at, piece = back[size]
            out.extend([piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(word[at:size].encode())])
            size = at
        return tuple(reversed(out))

    def encode(self, text: str) -> list[int]:
        """Piece ids of a text; the first word is encoded as if a space stood before it."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        return list(chain.from_iterable(map(self.known.__getitem__, self.words.findall(" " + text)))) if text else []

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.surface.__getitem__, ids)).decode()[1:]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, pieces, n_pieces, n_byte_pieces, restored) for every whole text.

    ``restored`` tells whether the pieces decode to the text exactly. Null and empty
    texts have no pieces. The vocabulary has a fixed size and is sent to every executor.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_pieces(model_file))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, pieces array<int>, n_pieces int, " \
             "n_byte_pieces int, restored boolean"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(*vocabulary.value)
        is_byte = np.zeros(len(codec.surface), bool)
        is_byte[codec.byte_ids] = True
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                arrays, same = [], []
                for text in part.column(1).to_pylist():
                    ids = codec.encode(text or "")
                    same.append(codec.decode(ids) == (text or ""))
                    arrays.append(np.array(ids, np.int32))
                sizes = np.array([len(a) for a in arrays], np.int32)
                flat = np.concatenate(arrays)
                pieces = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), flat)
                in_bytes = np.array([is_byte[a].sum() for a in arrays], np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0), pieces, pa.array(sizes), pa.array(in_bytes), pa.array(same)],
                                                 ["doc_id", "pieces", "n_pieces", "n_byte_pieces", "restored"])

    return docs.select("doc_id", F.col("text")).mapInArrow(encode, schema)


def encode_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of all documents, with the vocabulary in the folder that TOKENIZER_DIR names."""
    return encode_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
