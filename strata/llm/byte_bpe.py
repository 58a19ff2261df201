"""Byte-level BPE encoding and decoding in time linear in the text.

A text is split by the tokenizer's pattern, and each piece is encoded by
itself. A sequence of tokens is what the merges produce exactly when every two
neighbours are: merging their joined bytes gives the two back. So the encoder
takes the longest token at each place, falls back to shorter ones while the
pair with the token before doesn't hold, and steps back where none does. An
Aho-Corasick automaton over the vocabulary (bytes written as Latin-1
characters) finds the longest tokens of all places in one pass; answers about
pairs are remembered, and so are the tokens of frequent pieces.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from pathlib import Path

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.rows import Memo, per_process, per_value
from strata.sources.tables import read_input

RANKS_FILE = "byte_bpe_50k.tiktoken"

# The split pattern that belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

REMEMBERED_PIECES = 600_000
REMEMBERED_PAIRS = 1_000_000


class ByteBpe:
    """Encoder and decoder for a rank file: lines of a Base64 token and its rank, which is its id."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        pairs = [line.split() for line in ranks.splitlines() if line]
        self.tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
        self.ids = {token.decode("latin-1"): rank for rank, token in self.tokens.items()}
        self.sizes = [len(self.tokens[rank]) for rank in range(len(self.tokens))]
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in self.ids.items():
            self.automaton.add_word(token, rank)
        self.automaton.make_automaton()
        self.split = regex.compile(pattern).findall
        self.shorter = Memo(self._shorter, len(self.tokens))
        self.fits = Memo(self._fits, REMEMBERED_PAIRS)
        self.packed = Memo(self._packed, REMEMBERED_PIECES)

    def encode(self, text: str | None) -> bytes:
        """The token ids of ``text`` as little-endian unsigned 32-bit integers; none for null."""
        return b"".join(map(self.packed.__getitem__, self.split(text))) if text else b""

    def decode(self, packed: bytes) -> bytes:
        """The bytes that the packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))

    def encode_piece(self, piece: str) -> list[int]:
        """The tokens of one piece, given as Latin-1 characters."""
        if piece in self.ids:
            return [self.ids[piece]]
        sizes, shorter, fits, count = self.sizes, self.shorter, self.fits, len(self.sizes)
        longest = [0] * len(piece)
        for end, token in self.automaton.iter(piece):
            longest[end + 1 - sizes[token]] = token  # a match that ends later is longer
        longest.append(None)
        found, at, dead = [], 0, set()
        token = longest[0]
        while at < len(piece):
            while token is not None:
                end = at + sizes[token]
                if end not in dead and (not found or fits[found[-1] * count + token]):
                    found.append(token)
                    at = end
                    token = longest[at]
                    break
                token = shorter[token]
            else:
                dead.add(at)
                last = found.pop()
                at -= sizes[last]
                token = shorter[last]
        return found

    def merge(self, data: bytes) -> list[int]:
        """The tokens of ``data`` by the merges themselves: lowest rank first, leftmost among equals."""
        parts = [chr(b) for b in data]
        while len(parts) > 1:
            ranks = [self.ids.get(a + b, len(self.ids)) for a, b in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == len(self.ids):
                break
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ids[part] for part in parts]

    def _packed(self, piece: str) -> bytes:
        tokens = self.encode_piece(piece.encode().decode("latin-1"))
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def _shorter(self, token: int) -> int | None:
        """The longest token that begins ``token`` and is shorter."""
        text = self.tokens[token].decode("latin-1")
        return next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), None)

    def _fits(self, pair: int) -> bool:
        first, second = divmod(pair, len(self.sizes))
        return self.merge(self.tokens[first] + self.tokens[second]) == [first, second]


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file of the tokenizer ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE).read_bytes()


def encode_texts(ranks: bytes):
    """A column function from text to its token ids, ``array<int>``; null and empty text have none."""

    def make():
        encode = per_process(ByteBpe, ranks).encode
        return lambda text: np.frombuffer(encode(text), "<u4").astype("i4")

    return per_value(make, "array<int>")


def decode_tokens(ranks: bytes):
    """A column function from token ids to the text they stand for; null for null."""

    def make():
        decode = per_process(ByteBpe, ranks).decode
        return lambda ids: None if ids is None else decode(np.array(ids, "<u4").tobytes()).decode(errors="replace")

    return per_value(make, "string")


def token_digests(ranks: bytes):
    """A column function that encodes a text, decodes the ids again and describes both.

    Returns the number of tokens, the SHA-256 of the ids as little-endian
    unsigned 32-bit integers and the SHA-256 of the decoded bytes.
    """

    def make():
        own = per_process(ByteBpe, ranks)

        def describe(text):
            packed = own.encode(text)
            decoded = own.decode(packed)
            return len(packed) // 4, hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest()

        return describe

    return per_value(make, "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of the ids and of the decoded bytes."""
    documents = read_input(spark, folder, "documents").select("doc_id", "text")
    return documents.select("doc_id", token_digests(read_ranks())("text").alias("found")).select("doc_id", "found.*")
