import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, posexplode
from tokenizers import Tokenizer

from docklake.llm import packing, queries
from docklake.llm.byte_pairs import ByteLevelBPEEncoder
from docklake.llm.genetic import Island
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

TOKENIZER_PATH = get_tokenizer_path(queries.BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
# These fill 18 bins of 100 exactly, while best-fit decreasing needs 22.
ADVERSARIAL_LENGTHS = [51] * 12 + [27] * 12 + [26] * 12 + [23] * 24


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def count_sequences(packed_df, capacity):
    """Return the sequence count, asserting that each is contiguous from offset 0 and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_sorted_tuples(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def lengths_table(spark, lengths):
    return spark.range(1).select(posexplode(lit(lengths)).alias("doc_id", "length"))


def test_pieces_match_reference_tokenizer_and_assemble_into_sequences(spark):
    rng = random.Random(1)
    fragments = [
        *" \n\t'sé1.x漢",
        "  ",
        " ",
        "\u0085",
        " ",
        "　",
        "\x1c",
        "'ll",
        "<|endoftext|>",
        "word",
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *fuzzed_texts,
                " a" * 31,
                " a" * 32,
                generate_text(rng, 20_000),
            ]
        ),
        *[(None, "twice")] * 2,
    ]
    pieces_df = packing.tokenize_and_split(
        with_conflicting_columns(documents(spark, rows)),
        TOKENIZER_PATH,
        end_id=2,
        capacity=32,
    )
    packed_df = packing.pack_sequences(
        pieces_df, 32, evolution=packing.EvolutionConfig(pool_size=100)
    ).cache()
    assert collect_sorted_tuples(packed_df, *pieces_df.columns) == sort_rows(
        expected_pieces(rows, 32)
    )

    sequences = dict(
        collect_sorted_tuples(
            packing.assemble_sequences(packed_df), "sequence_id", "ids"
        )
    )
    assert len(sequences) == count_sequences(packed_df, 32)
    for sequence_id, offset, ids in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)
    packed_df.unpersist()


def test_encoder_matches_reference_for_all_tokens_and_random_concatenations():
    rng = random.Random(2)
    tokens = REFERENCE_TOKENIZER.decode_batch(
        [[token_id] for token_id in range(REFERENCE_TOKENIZER.get_vocab_size())], False
    )
    texts = [f"ab {token}\n{token}{rng.choice(tokens).strip()}" for token in tokens]
    encoder = ByteLevelBPEEncoder(Path(TOKENIZER_PATH).read_text(encoding="utf-8"))
    ids, offsets = encoder.encode(pa.array(texts, pa.large_string()))
    expected = REFERENCE_TOKENIZER.encode_batch_fast(texts, add_special_tokens=False)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_genetic_packing_beats_best_fit_decreasing_and_is_deterministic(spark):
    pieces_df = with_conflicting_columns(lengths_table(spark, ADVERSARIAL_LENGTHS))
    config = packing.EvolutionConfig(generations=150)
    packed_df = packing.pack_sequences(pieces_df, 100, evolution=config)
    assert Island(np.array(ADVERSARIAL_LENGTHS), 100, [0]).found(1)[0].max() + 1 == 22
    assert count_sequences(packed_df, 100) <= 19
    repacked_df = packing.pack_sequences(
        pieces_df.repartition(5), 100, evolution=config
    )
    assert collect_sorted_tuples(
        repacked_df, "doc_id", "sequence_id", "offset"
    ) == collect_sorted_tuples(packed_df, "doc_id", "sequence_id", "offset")
    assert_conflicting_columns_preserved(packed_df)


def test_crossover_injects_fuller_bin_and_unassigns_rest_of_overlapping_bins():
    island = Island(np.array([60, 40, 30, 50, 99]), 100, [0])
    parent_a = np.array([0, 1, 0, 1, 2])
    parent_b = np.array([0, 0, 1, 1, 2])
    assert island.cross(parent_a, parent_b).tolist() == [3, 3, -1, -1, 2]


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert queries.build_packing_plan(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_sequences(lengths_table(spark, [0, 5, 11]), 10)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        packing.tokenize_and_split(
            documents(spark, []), get_tokenizer_path("word_bpe_49k.json"), 2, 32
        )


def test_packs_entire_sample_with_minimal_padding(spark, datasets):
    data_dir = str(datasets / "sf0.01")
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(rows, 1_024)
    ]
    packed_df = queries.best_fit_packing(spark, data_dir)
    assert collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    assert (
        count_sequences(packed_df, 1_024)
        <= 1.005 * sum(piece[3] for piece in expected) / 1_024
    )
