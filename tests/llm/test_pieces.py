"""Tests for encoding, normalisation and token byte spans against the sentencepiece library."""

from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    collect_by_doc_id,
    corpus,
    sha256_hex,
    conflicting_columns_preserved,
    with_conflicting_columns,
)
from vanehouse.llm import queries
from vanehouse.llm.piece_model import PieceModel
from vanehouse.llm.pieces import decode, encode

# Characters that normalisation expands, composes, deletes, maps to spaces or leaves unchanged.
FRAGMENTS = [*"ae \n\t▁ﬁ㍿Ａｶﾞ̣́¨​　\x01�😀가𓀀", "  ", "<s>", "the"]

# Serialized protobuf fields that each override one setting when appended to a model.
NO_BYTE_FALLBACK = b"\x12\x03\x98\x02\x00"
SPACE_AS_SUFFIX = b"\x12\x03\xc0\x01\x01"


def field(field_number, payload):
    varint_bytes, size = bytearray(), len(payload)
    while size >= 0x80:
        varint_bytes.append(size & 0x7F | 0x80)
        size >>= 7
    return bytes([field_number << 3 | 2, *varint_bytes, size]) + payload


@cache
def variant(rule, dummy_prefix, squeeze):
    """Return the corpus model and a reference processor with the given normalisation settings."""
    spec = SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec()
    flags = bytes([0x18, dummy_prefix, 0x20, squeeze, 0x28, True])
    proto = queries.load_piece_model().proto + field(3, spec + flags)
    return PieceModel.parse(proto), SentencePieceProcessor(model_proto=proto)


def without_byte_pieces():
    """Return the corpus model and a reference processor with byte fallback disabled.

    Byte pieces are marked unused, so rare characters encode as the unknown token.
    """
    proto = queries.load_piece_model().proto.replace(
        b">\x15\0\0\0\0\x18\x06", b">\x15\0\0\0\0\x18\x05"
    )
    proto += NO_BYTE_FALLBACK
    return PieceModel.parse(proto), SentencePieceProcessor(model_proto=proto)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join),
        min_size=1,
        max_size=5,
    ),
    st.sampled_from(["identity", "nfkc", "nmt_nfkc_cf"]),
    st.booleans(),
    st.booleans(),
)
def test_normalisation_and_alignment_match_sentencepiece(
    texts, rule, dummy_prefix, squeeze
):
    model, reference = variant(rule, dummy_prefix, squeeze)
    actual = model.normalizer(pa.array(texts))
    for i, text in enumerate(texts):
        row_slice = slice(actual.offsets[i], actual.offsets[i + 1])
        expected, char_offsets = reference.normalize(text, with_offsets=True)
        assert actual.data[row_slice].tobytes().decode() == expected.replace("▁", " ")
        if expected:
            source_offsets = [
                *actual.origins[row_slice][actual.data[row_slice] & 0xC0 != 0x80],
                actual.ends[i],
            ]
            expected_byte_offsets = [len(text[:n].encode()) for n in char_offsets]
            assert source_offsets[dummy_prefix:] == expected_byte_offsets[dummy_prefix:]


@pytest.mark.parametrize(
    "build",
    [
        lambda: variant("identity", 1, 0),
        lambda: variant("nmt_nfkc", 1, 1),
        without_byte_pieces,
    ],
    ids=["identity", "character_map", "unknown_pieces"],
)
def test_ids_spans_and_decoding_match_sentencepiece(spark, build):
    model, reference = build()
    rng = RandomTextGenerator().random
    texts = [
        *EDGE_CASE_TEXTS,
        *("a" + "".join(rng.choices(FRAGMENTS, k=12)) for _ in range(200)),
    ]
    rows = collect_by_doc_id(
        decode(encode(with_conflicting_columns(corpus(spark, texts)), model), model)
    )
    assert conflicting_columns_preserved(rows.values())
    for doc_id, row in rows.items():
        text = texts[doc_id] or ""
        assert (
            row.ids == reference.encode(text)
            and len(row.boundaries) == len(row.ids) + 1
        )
        assert row.decoded == (reference.decode(row.ids) if row.ids else "")
        spans = reference.encode_as_offset_mapping(text)["offsets"]
        end_offsets = [len(text[:end].encode()) for _, end in spans]
        assert row.boundaries[1:] == end_offsets


def test_token_boundaries_map_to_source_bytes(spark):
    model, reference = variant("nmt_nfkc", 1, 1)
    text = "  ﬁne   Ｃａｔ "
    (row,) = encode(corpus(spark, [text]), model).collect()
    spans = [
        text.encode()[start:end].decode() for start, end in pairwise(row.boundaries)
    ]
    assert (reference.id_to_piece(row.ids), spans) == (
        ["▁fine", "▁Cat"],
        ["ﬁne", "   Ｃａｔ"],
    )


def test_invalid_ids_decode_as_unknown(spark):
    invalid_rows = [(0, None), (1, [None, -1, 10**9])]
    ids_df = spark.createDataFrame(invalid_rows, "doc_id long, ids array<long>")
    decoded = collect_by_doc_id(decode(ids_df, queries.load_piece_model()))
    assert (decoded[0].decoded, decoded[1].decoded) == ("", " ⁇ " * 3)


def test_rejects_model_with_unsupported_whitespace_suffix():
    with pytest.raises(ValueError, match="space"):
        PieceModel.parse(queries.load_piece_model().proto + SPACE_AS_SUFFIX)


def test_corpus_digests_match_sentencepiece(spark, corpora):
    reference = SentencePieceProcessor(model_proto=queries.load_piece_model().proto)
    rows = collect_by_doc_id(queries.piece_digests(spark, corpora["sf0.01"]))
    for doc_id, row in collect_by_doc_id(
        queries.read_table(spark, corpora["sf0.01"], "documents")
    ).items():
        ids = reference.encode(row.text)
        digests = sha256_hex(",".join(map(str, ids))), sha256_hex(reference.decode(ids))
        assert tuple(rows[doc_id]) == (
            doc_id,
            len(ids),
            *digests,
            len(row.text.encode()),
        )
