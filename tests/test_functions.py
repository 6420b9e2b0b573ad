from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reeltag import Hashing
from reeltag.functions.hashing import hash_bucket, uniform_hash
from reeltag.functions.text import is_filled, loose_key, strip_line_end, tokens
from tests import brute_force
from tests.helpers import create_df


def apply_to_texts(spark, column_fn, texts):
    df = create_df(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


def test_is_filled_rejects_null_empty_and_space_only_text(spark):
    texts = [None, "", "  ", "\t", "\xa0", " a "]
    assert apply_to_texts(spark, is_filled, texts) == [
        False,
        False,
        False,
        True,
        True,
        True,
    ]


def test_tokenization_preserves_case_punctuation_and_non_trailing_empty_tokens(spark):
    assert apply_to_texts(
        spark, tokens, ["a  b ", " a", "The the the.", "a\tb\xa0c\n"]
    ) == [
        ["a", "", "b"],
        ["", "a"],
        ["The", "the", "the."],
        ["a\tb\xa0c\n"],
    ]


def test_only_ascii_whitespace_is_stripped(spark):
    assert apply_to_texts(
        spark, strip_line_end, [" a \t\x0b\x0c\r\n", "a\x85\xa0"]
    ) == [" a", "a\x85\xa0"]


def test_loose_key_lowercases_only_ascii_letters(spark):
    assert apply_to_texts(spark, loose_key, [" ÖDD One "]) == ["Ödd one"]


def test_known_hashes(spark):
    assert apply_to_texts(spark, lambda key: uniform_hash(11, key), ["42"]) == [
        3145335017 / 2**32
    ]
    assert apply_to_texts(
        spark, lambda term: hash_bucket(term, Hashing()), ["café"]
    ) == [98276]
    terms = ["", "a", "the", "plot", "murder", "café", "a😀"]
    buckets = [0, 97, 114801, 298209, 413703, 948769, 817540]
    assert (
        apply_to_texts(spark, lambda term: hash_bucket(term, Hashing("java")), terms)
        == buckets
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(), min_size=30))
def test_hash_buckets_match_reference_for_arbitrary_text(spark, terms):
    def compute_buckets(term):
        return F.array(hash_bucket(term, Hashing()), hash_bucket(term, Hashing("java")))

    expected = [
        [brute_force.bucket(term), brute_force.java_bucket(term)] for term in terms
    ]
    assert apply_to_texts(spark, compute_buckets, terms) == expected
