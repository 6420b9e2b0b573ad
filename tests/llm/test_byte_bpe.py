import hashlib
import os
import random
import struct
import unicodedata

import pytest
import tiktoken
from pyspark.sql import functions as F

from reeltag.llm import byte_bpe, queries
from reeltag.llm.byte_bpe import ByteBpe, decode_documents, encode_documents, read_ranks
from reeltag.llm.tables import read_table
from tests.helpers import create_df, collect_sorted
from tests.llm.corpora import create_documents_df, make_edge_case_rows

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def make_reference_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    pattern = byte_bpe.SPLIT_PATTERN
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def expected_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.DEFAULT_RANKS)
    return make_reference_encoder(read_ranks(path))


def make_edge_case_texts():
    rng = random.Random(0)
    fragments = [*" \t\n\r\x0b\x1c\x1f\x85\xa0\u2003\u200b\ufeff\x00▁Āa1²٣é語🙂'"]
    fragments += ["'s", "'LL", "  ", "the"]
    random_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    return random_texts + [
        "<unk> <|endoftext|> <s>",
        "a" * 20_001,
        " " * 5000 + "x",
        "e\u0301\u0301",
    ]


def test_token_ids_match_tiktoken_and_round_trip(spark, tokenizer, expected_ids):
    rows = make_edge_case_rows() + list(enumerate(make_edge_case_texts()))
    actual = decode_documents(
        encode_documents(create_documents_df(spark, rows), tokenizer), tokenizer
    )
    expected = [
        (doc_id, expected_ids(text), True, (text or "").encode())
        for doc_id, text in rows
    ]
    assert collect_sorted(actual) == sorted(expected, key=repr)


@pytest.mark.parametrize("assigned", [True, False])
def test_tokenization_matches_tiktoken_for_all_code_points(
    spark, tokenizer, expected_ids, assigned
):
    code_points = [cp for cp in range(0x110000) if not 0xD800 <= cp <= 0xDFFF]
    code_points = [
        cp for cp in code_points if (unicodedata.category(chr(cp)) != "Cn") == assigned
    ]
    rows = [
        (n, "".join(f"{chr(cp)}'s" for cp in code_points[n::64])) for n in range(64)
    ]
    actual = dict(
        collect_sorted(
            encode_documents(create_documents_df(spark, rows), tokenizer),
            "doc_id",
            "token_ids",
        )
    )
    assert [n for n, text in rows if actual[n] != expected_ids(text)] == []


def test_encodes_token_unreachable_by_merges(spark):
    tokens = SINGLE_BYTES + [b"bc", b"ab", b"cd", b"abcd", b"aa"]
    rows = list(enumerate(["abcd", "abcde", "aaa"]))
    actual = encode_documents(create_documents_df(spark, rows), ByteBpe(spark, tokens))
    assert collect_sorted(actual) == [
        (n, make_reference_encoder(tokens)(text), True) for n, text in rows
    ]


def test_round_trip_preserves_invalid_utf8(spark, tokenizer):
    # Synthetic input containing deliberately invalid UTF-8.
    docs = create_df(spark, [(1, b"caf\xe9 \xff\xfe ok")], "doc_id long, text binary")
    encoded = encode_documents(
        docs.withColumn("text", F.col("text").cast("string")), tokenizer
    )
    assert (
        decode_documents(encoded, tokenizer).first().decoded == b"caf\xe9 \xff\xfe ok"
    )


def test_handles_null_token_ids_and_empty_input(spark, tokenizer):
    encoded = create_df(spark, [(None,), ([None, 0],)], "token_ids array<int>")
    assert collect_sorted(decode_documents(encoded, tokenizer), "decoded") == [
        (b"!",),
        (b"",),
    ]
    assert encode_documents(create_documents_df(spark, []), tokenizer).collect() == []


def test_rejects_invalid_vocabularies(tmp_path):
    (tmp_path / "gap").write_bytes(b"YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="without gaps"):
        read_ranks(str(tmp_path / "gap"))
    with pytest.raises(ValueError, match="256 single bytes"):
        byte_bpe.serialise_model(SINGLE_BYTES[1:])


def test_query_digests_match_tiktoken(spark, medium_dir, expected_ids):
    def build_expected_row(doc):
        ids = expected_ids(doc.text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        text = doc.text.encode()
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (packed, text)),
        )

    expected = map(
        build_expected_row, read_table(spark, medium_dir, "documents").collect()
    )
    assert collect_sorted(queries.token_round_trip(spark, medium_dir)) == sorted(
        expected, key=repr
    )
