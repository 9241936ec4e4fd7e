import hashlib
import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from docklake.llm import pieces, queries, words
from docklake.llm.tables import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

MODEL_PATH = get_tokenizer_path(queries.PIECE_TOKENIZER)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
VOCABULARY = pieces.Vocabulary.load(MODEL_PATH)
ENCODER = pieces.PieceEncoder(VOCABULARY)
DECODER = pieces.PieceDecoder(VOCABULARY)

FRAGMENTS = (
    st.sampled_from(list(VOCABULARY.ids))
    | st.text(" ▁\n\r=-.*ae", max_size=40)
    | st.text(max_size=4)
)
IDS = (
    st.integers(0, 300)
    | st.integers(0, len(VOCABULARY.surfaces) - 1)
    | st.sampled_from([1, 35, 28705, 198, 172])
)


def encode(texts, encoder=ENCODER):
    return encoder.encode(pa.array(texts, pa.large_string())).to_pylist()


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=8).map("".join), min_size=1, max_size=4))
def test_encode_matches_reference_for_arbitrary_text(texts):
    assert encode(texts) == [REFERENCE_TOKENIZER.encode(text) for text in texts]


def test_control_token_interrupts_multibyte_character():
    id_lists = [[197, 1, 131], [1, 197, 131, 2], [197, 2, 1, 131]]
    assert DECODER.decode(
        pa.array(id_lists, pa.list_(pa.int32()))
    ).to_pylist() == REFERENCE_TOKENIZER.decode(id_lists)


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(IDS, max_size=6))
def test_decode_matches_reference_for_arbitrary_ids(ids):
    assert DECODER.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids)
    ]


def test_encode_matches_reference_for_all_pieces_and_tied_merges():
    texts = [
        *VOCABULARY.ids,
        *(
            char * count + suffix
            for char in " =a-"
            for count in range(70)
            for suffix in ("", "x")
        ),
    ]
    assert encode(texts) == REFERENCE_TOKENIZER.encode(texts)


def test_word_cache_eviction_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(words, "MAX_REMEMBERED_BYTES", 3_000)
    rng = random.Random(1)
    encoder = pieces.PieceEncoder(VOCABULARY)
    for text in (generate_text(rng, 40) for _ in range(20)):
        assert encode([text], encoder) == [REFERENCE_TOKENIZER.encode(text)]


def test_round_trips_edge_case_long_and_duplicate_rows(spark):
    long_word = "".join(random.Random(2).choices("abcde", k=200_000))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_word, " " * 50_000, "<s></s><unk>"]),
        *[(None, "twice")] * 2,
    ]
    decoded_df = pieces.decode_pieces(
        pieces.encode_pieces(
            with_conflicting_columns(documents(spark, rows)), VOCABULARY
        ),
        VOCABULARY,
    )
    expected = (
        (doc_id, REFERENCE_TOKENIZER.encode(text or ""), text or "")
        for doc_id, text in rows
    )
    assert collect_sorted_tuples(decoded_df, "doc_id", "ids", "decoded") == sort_rows(
        expected
    )
    assert_conflicting_columns_preserved(decoded_df)
    assert DECODER.decode(pa.array([None], pa.list_(pa.int32()))).to_pylist() == [""]


def test_empty_table(spark):
    assert pieces.encode_pieces(documents(spark, []), VOCABULARY).isEmpty()


def test_sample_digests_match_reference(spark, sample):
    expected = []
    for doc_id, text in collect_sorted_tuples(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text"
    ):
        ids = REFERENCE_TOKENIZER.encode(text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_tuples(
        queries.sentencepiece_round_trip(spark, sample)
    ) == sort_rows(expected)
