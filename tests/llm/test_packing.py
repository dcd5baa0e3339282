from collections import Counter

import numpy as np
import pytest

from casechatter.llm.encoding import resolve_tokenizer_path
from casechatter.llm.packing import TOKEN_ID_DTYPE, assemble_sequences, pack_documents
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    table,
    reference_token_ids,
    add_colliding_columns,
)
from tests.support.faults import fail_first_task_attempt

TOKENIZER = "word_bpe_49k.json"


def decode_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()


@pytest.mark.parametrize("partitions", [1, 7])
def test_packing_is_contiguous_and_lossless_with_task_retries(spark, partitions):
    rows = [(n, generate_text(n, 7 * n)) for n in range(30)] + make_edge_case_rows()
    docs_df = add_colliding_columns(
        fail_first_task_attempt(table(spark, rows).repartition(partitions))
    )
    pieces_df = pack_documents(
        docs_df, resolve_tokenizer_path(TOKENIZER), end_id=2, sequence_length=64
    )

    position, reassembled_docs = 0, []
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        assert (piece.sequence_id, piece.offset) == divmod(position, 64)
        assert 0 < piece.length == len(decode_token_ids(piece)) <= 64 - piece.offset
        if piece.start == 0:
            reassembled_docs.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            reassembled_docs[-1][0],
            len(reassembled_docs[-1][2]),
        )
        reassembled_docs[-1][2].extend(decode_token_ids(piece))
        position += piece.length
    assert all(len(ids) == doc_tokens for _, doc_tokens, ids in reassembled_docs)
    expected = Counter(
        (doc_id, (*reference_token_ids(TOKENIZER, text), 2)) for doc_id, text in rows
    )
    assert (
        Counter((doc_id, tuple(ids)) for doc_id, _, ids in reassembled_docs) == expected
    )


@pytest.mark.parametrize(
    "last_text, last_sequence", [("b b", "bbE....."), ("b b b", "bbbE")]
)
def test_pads_short_sequence_unless_length_is_power_of_two(
    spark, last_text, last_sequence
):
    docs_df = table(spark, [(1, "a a a a a a"), (2, None), (3, last_text)]).coalesce(1)
    pieces_df = pack_documents(
        docs_df, resolve_tokenizer_path(TOKENIZER), end_id=2, sequence_length=8
    )
    full_row, last_row = (
        assemble_sequences(pieces_df, pad_id=70_000, sequence_length=8)
        .orderBy("sequence_id")
        .collect()
    )
    symbol_by_id = {
        reference_token_ids(TOKENIZER, "a")[0]: "a",
        reference_token_ids(TOKENIZER, "b")[0]: "b",
        2: "E",
        70_000: ".",
    }
    assert [
        "".join(symbol_by_id[token_id] for token_id in decode_token_ids(row))
        for row in (full_row, last_row)
    ] == ["aaaaaaEE", last_sequence]
    assert full_row.boundaries == [(0, 1, 0, 7), (7, 2, 0, 1)]


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            table(spark, []), resolve_tokenizer_path(TOKENIZER), end_id=2
        ).collect()
        == []
    )
