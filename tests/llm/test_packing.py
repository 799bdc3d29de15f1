import os
from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedgauge.llm import queries
from feedgauge.llm.packing import (
    SequenceLengths,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
    token_ids,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, prose, with_conflicting_columns, tokenize

LENGTHS = SequenceLengths((16, 32, 64), overhead=4, attention_parity=256)


def assert_valid_packing(chunks, capacities):
    sequences = defaultdict(list)
    for chunk in sorted(
        (chunk for chunk in chunks if chunk.length), key=lambda chunk: chunk.position
    ):
        sequences[chunk.sequence_id].append(chunk)
    for sequence_chunks in sequences.values():
        *positions, filled = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [chunk.position for chunk in sequence_chunks] == positions
        min_capacity = min(capacity for capacity in capacities if capacity >= filled)
        assert {(chunk.filled, chunk.capacity) for chunk in sequence_chunks} == {
            (filled, min_capacity)
        }


@settings(deadline=None)
@given(st.lists(st.integers(1, 64), max_size=60))
def test_single_capacity_matches_best_fit_decreasing(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= 64), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    assert sorted(
        pack_best_fit(sorted(sizes, reverse=True), SequenceLengths((64,)))[3]
    ) == sorted(loads)


def test_bins_open_at_lowest_cost_capacity_and_shrink_to_fit():
    assert pack_best_fit([21] * 3, LENGTHS)[2] == [64]
    assert pack_best_fit([16] * 4, LENGTHS)[2] == [32, 32]
    assert pack_best_fit([44, 44, 21, 20, 20], LENGTHS) == (
        [0, 1, 2, 1, 0],
        [0, 0, 0, 44, 44],
        [64, 64, 32],
        [64, 64, 21],
    )


def test_query_packs_all_words_with_little_padding(spark, small_dir):
    chunks = queries.packed_sequences(spark, small_dir).collect()
    assert_valid_packing(chunks, SequenceLengths().capacities)
    word_count = sum(
        len(tokenize(row.text))
        for row in queries.read_table(spark, small_dir, "documents").collect()
    )
    assert sum(chunk.length for chunk in chunks) == word_count
    assert word_count > 0.99 * sum(
        {chunk.sequence_id: chunk.capacity for chunk in chunks}.values()
    )


def test_edge_case_rows_round_trip_through_packed_sequences(build):
    rows = [
        *((n, prose(n, n % 70)) for n in range(90)),
        (100, None),
        (None, "no id"),
        (101, prose(0, 20_000)),
    ]
    rows += [(102, prose(1, 128))] * 3
    docs = with_conflicting_columns(documents(build, rows))
    placements = pack_documents(docs, LENGTHS, shard_pieces=100)
    chunks = placements.collect()
    assert_valid_packing(chunks, LENGTHS.capacities)
    assert collect_sorted_rows(
        pack_documents(docs.repartition(3), LENGTHS, shard_pieces=100)
    ) == collect_sorted_rows(chunks)

    sequences = {
        row.sequence_id: row.tokens
        for row in assemble_sequences(docs, placements).collect()
    }

    rebuilt = {(chunk.doc_id, chunk.copy): () for chunk in chunks}
    for chunk in sorted(
        (chunk for chunk in chunks if chunk.length), key=lambda chunk: chunk.start
    ):
        rebuilt[chunk.doc_id, chunk.copy] += tuple(
            sequences[chunk.sequence_id][chunk.position :][: chunk.length]
        )
    expected = Counter((doc_id, tuple(tokenize(text))) for doc_id, text in rows)
    assert (
        Counter((doc_id, words) for (doc_id, _), words in rebuilt.items()) == expected
    )


def test_packing_supports_token_ids(build):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = documents(build, [(1, prose(1, 8)), (2, None)]).withColumn(
        "ids", token_ids("text", path)
    )
    placements = pack_documents(docs, LENGTHS, tokens=F.size("ids"))
    (sequence,) = assemble_sequences(docs, placements, tokens=F.col("ids")).collect()
    assert Tokenizer.from_file(path).decode(sequence.tokens) == prose(1, 8)


def test_empty_table_produces_no_sequences(build):
    assert collect_sorted_rows(pack_documents(documents(build, []))) == []
