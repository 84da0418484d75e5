import hashlib
import json
import os
import random
import struct
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortspark.llm import bpe
from cohortspark.llm.bpe_vocabulary import Vocabulary
from cohortspark.llm.corpus import read_table
from cohortspark.llm.queries import VOCABULARY_FILE, token_digests
from cohortspark.session import create_small_dataframe
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpora import documents, make_edge_case_rows, normalize_rows

WORD_VOCABULARY_PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
BYTE_VOCABULARY_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Fragments for generating synthetic, deliberately malformed test texts.
TEXT_FRAGMENTS = [
    *"ab AB the 's 'LL ' . ... !! 1 42 ½ ß İ ΟΔΟΣ é é ́ 한 하 日本 \U0001f600".split(),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|end",
        "</w>",
        "\x00",
        "﻿",
    ),
    *" \n\t\x1c\x85  　",
    *[" "] * 8,
]


def make_adversarial_rows() -> list[tuple]:
    rng = random.Random(7)
    fuzzed_rows = [
        (i, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))))
        for i in range(800)
    ]
    repetitive_rows = [
        (1000 + n, "a" * n + " " + "ab" * n + " " + "!" * n) for n in range(1, 40)
    ]
    return (
        make_edge_case_rows() + fuzzed_rows + repetitive_rows + [(2000, "xyz" * 20_000)]
    )


@pytest.mark.parametrize(
    ("path", "match_special"),
    [
        (WORD_VOCABULARY_PATH, True),
        (BYTE_VOCABULARY_PATH, True),
        (WORD_VOCABULARY_PATH, False),
    ],
)
def test_round_trip_matches_reference_tokenizer(spark, path, match_special):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not match_special
    expected = []
    for doc_id, text in normalize_rows(make_adversarial_rows()):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected.append((doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    actual = bpe.round_trip(
        documents(spark, make_adversarial_rows()), Vocabulary(path), match_special
    )
    assert_rows(actual.drop("ids_sha256"), expected)


def test_byte_level_round_trip_is_lossless(spark):
    vocabulary = Vocabulary(BYTE_VOCABULARY_PATH)
    encoded = bpe.encode(documents(spark, make_adversarial_rows()), vocabulary)
    assert_rows(
        bpe.decode(encoded, vocabulary), normalize_rows(make_adversarial_rows())
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    rows = [(1, None), (2, [64, None, -1, 10**9, 65]), (3, [127])]
    encoded = create_small_dataframe(spark, rows, "doc_id long, token_ids array<int>")
    assert_rows(
        bpe.decode(encoded, Vocabulary(BYTE_VOCABULARY_PATH)),
        [(1, ""), (2, "ab"), (3, "�")],
    )


def test_handles_empty_input_and_invalid_utf8(spark):
    vocabulary = Vocabulary(BYTE_VOCABULARY_PATH)
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []
    blank_df = documents(spark, [(1, None), (2, "")])
    assert_rows(
        bpe.round_trip(blank_df, vocabulary).select("token_ids", "decoded"),
        [([], "")] * 2,
    )
    invalid_df = blank_df.withColumn("text", F.lit(b"a\xff").cast("string"))
    assert_rows(bpe.round_trip(invalid_df, vocabulary).select("decoded"), [("a�",)] * 2)


def test_rejects_unsupported_tokenizer_settings(tmp_path):
    spec = json.loads(Path(BYTE_VOCABULARY_PATH).read_text(encoding="utf-8"))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="pre_tokenizer"):
        Vocabulary(str(tmp_path / "other.json"))


def test_query_computes_digests_without_shuffle(spark, tiny_data):
    tokenizer = Tokenizer.from_file(WORD_VOCABULARY_PATH)
    expected = []
    for row in read_table(spark, tiny_data, "documents").collect():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = [hashlib.sha256(content).hexdigest() for content in (packed, decoded)]
        expected.append((row.doc_id, len(ids), *digests))
    assert "Exchange" not in get_physical_plan(token_digests(spark, tiny_data))
    assert_rows(token_digests(spark, tiny_data), expected)
