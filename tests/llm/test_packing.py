import json
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardlake.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    shortest_pack_first,
)
from cardlake.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    BatchEncoder,
    build_merge_ranks,
    resolve_tokenizer_path,
)
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_extra_columns,
    generate_random_text,
)

BYTE_BPE_TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID, PAD_ID = 1, 0


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, TOKEN_ID_DTYPE).tolist()


@pytest.mark.parametrize(
    "name, has_ranks", [(BYTE_BPE_TOKENIZER_FILE, True), ("word_bpe_49k.json", False)]
)
def test_batch_encoder_matches_tokenizer(name, has_ranks):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    ranks = build_merge_ranks(json.loads(tokenizer.to_str()), tokenizer)
    rng = Random(1)
    fragments = [*"    \n\t\x1c\x85  　'.<1é語🙂", "s", "ll", "word", "<|endoftext|>"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=i % 30)) for i in range(2000)
    ]
    texts += [
        f"a {chr(code_point)}b c{chr(code_point)}1 ." for code_point in range(0x800)
    ] + ["x " + "y" * 5000]

    token_ids, offsets = BatchEncoder(tokenizer, ranks).encode(pa.array(texts))

    assert bool(ranks) == has_ranks
    for text, actual_ids in zip(texts, np.split(token_ids, offsets[1:-1])):
        assert (
            actual_ids.tolist()
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 10**12)))
def test_packing_patterns_include_each_piece_exactly_once(histogram):
    patterns = shortest_pack_first(histogram, 24)

    packed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.used
            == sum(length * repeats for length, repeats in pattern.runs)
            <= 24
        )
        packed_counts.update(
            {length: repeats * pattern.sequences for length, repeats in pattern.runs}
        )
    assert packed_counts == histogram
    assert len(patterns) <= 2 * len(histogram)


def test_assigns_piece_to_shortest_sequence():
    patterns = shortest_pack_first({7: 1, 6: 1, 3: 1}, 10)
    assert {pattern.runs for pattern in patterns} == {((7, 1),), ((6, 1), (3, 1))}


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_lengths(length):
    with pytest.raises(ValueError):
        shortest_pack_first({length: 1}, 10)


def test_documents_round_trip_through_packed_sequences(spark):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(rng, 20_000),
        *(generate_random_text(rng, n) for n in range(60)),
    ]
    rows = [*enumerate(texts), (4, "one"), (None, "no id")]
    pieces_df = tokenize_and_split(
        create_documents_df(spark, rows),
        resolve_tokenizer_path(BYTE_BPE_TOKENIZER_FILE),
        END_ID,
        32,
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", *_conflicting_column_exprs_except_start()), 32
    )
    sequences = assemble_sequences(packed_df, PAD_ID, 32).collect()

    actual = defaultdict(list)
    for sequence in sequences:
        token_ids, offset = unpack_token_ids(sequence.ids), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            actual[piece.doc_id, piece.start].append(
                token_ids[offset : offset + piece.length]
            )
            offset += piece.length
        assert token_ids[offset:] == [PAD_ID] * (32 - offset)
    expected = defaultdict(list)
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(BYTE_BPE_TOKENIZER_FILE))
    )
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_ID,
        ]
        for start in range(0, len(token_ids), 32):
            expected[doc_id, start].append(token_ids[start : start + 32])
    assert actual == expected
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert sum(
        len(token_ids) for pieces in actual.values() for token_ids in pieces
    ) > 0.99 * 32 * len(sequences)
    assert preserves_extra_columns(
        packed_df.drop("start").selectExpr("*", "'start' AS start").take(5)
    )


def test_empty_input_produces_no_pieces(spark):
    pieces_df = tokenize_and_split(
        create_documents_df(spark, []),
        resolve_tokenizer_path(BYTE_BPE_TOKENIZER_FILE),
        END_ID,
    )
    assert pack_pieces(pieces_df).collect() == []


def _conflicting_column_exprs_except_start() -> list[str]:
    return [f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS if name != "start"]
