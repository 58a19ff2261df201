import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from strata.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_tokens, encode_texts, read_ranks, token_digests

ODD = ["", " ", "a" * 5000, "  \n\t x", "don't", "é漢字😀", "½Ⅷ12", "\x00\x1c\x85", "_-_ ", "the the"]


@pytest.fixture(scope="module")
def expected():
    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in read_ranks().splitlines())}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def test_ids_equal_those_of_the_tokenizer_library(expected):
    own, pick = ByteBpe(read_ranks()), random.Random(5)
    texts = ODD + ["".join(pick.choices("abcdeinorst", k=pick.randint(1, 60))) for _ in range(500)]
    texts += ["".join(pick.choices([*"aeé½Ⅷ1 \n_’😀漢", "ing", " th"], k=pick.randint(1, 40))) for _ in range(500)]
    for text in texts:
        packed = own.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == expected(text)
        assert own.decode(packed) == text.encode()


def test_columns_go_round_and_describe_tokens(documents, expected):
    frame = documents([*enumerate(ODD), (None, None)])
    ids = frame.select("text", encode_texts(read_ranks())("text").alias("ids"))
    for row in ids.withColumn("back", decode_tokens(read_ranks())("ids")).collect():
        assert row.back == (row.text or "") and row.ids == expected(row.text or "")
    found = frame.where(F.col("text").isNull()).select(token_digests(read_ranks())("text").alias("d")).first().d
    assert tuple(found) == (0, hashlib.sha256().hexdigest(), hashlib.sha256().hexdigest())
