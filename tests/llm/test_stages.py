"""The stages from documents to packed sequences, on small tables made up for these tests."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

from feedwright.llm.line_dedup import drop_shared_lines
from feedwright.llm.mixing import mix_sources, source_rates
from feedwright.llm.packing import pack_pieces
from feedwright.llm.quality_rules import text_counts
from feedwright.llm.stages import drop_near_copies, drop_repeated_lines, mix_to_target_shares, pack_sequences

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SHARED = "this line is shared"


def prose(seed: int, count: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeiounrst", k=draw.randint(2, 8))) for _ in range(count))


def table(spark, *rows):
    return spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in rows], DOCUMENTS)


def test_each_row_of_a_repeated_id_loses_its_own_lines(spark):
    docs = table(spark, (1, SHARED), (2, f"a\nb\nc\n{SHARED}"), (2, f"{SHARED}\nanother line\nd"), (2, "one line"), (None, SHARED), (None, SHARED))
    docs = docs.selectExpr("*", "'x' as n_lines", "'y' as _lines", "'z' as place", "'v' as `a.b`")
    rows = drop_shared_lines(docs).collect()
    assert sorted(r.text for r in rows) == sorted([SHARED, "a\nb\nc", "another line\nd", "one line", SHARED, SHARED])
    assert {(r.n_lines, r._lines, r.place, r["a.b"]) for r in rows} == {("x", "y", "z", "v")}
    assert sorted(r.n_lines_ for r in rows) == [1, 1, 1, 1, 3, 4]


def test_documents_left_blank_go_and_empty_ones_stay(spark):
    docs = table(spark, (1, SHARED), (2, f"\n{SHARED}\n\t"), (3, ""), (4, None))
    rows = drop_repeated_lines(spark, docs, "").collect()
    assert sorted((r.doc_id, r.n_chars) for r in rows) == [(1, len(SHARED)), (3, 0), (4, 0)]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, other, third = prose(1), prose(2), prose(3)
    near = one + " end"
    docs = table(
        spark, (5, one), (5, one), (3, near), (None, one), (3, other), (7, other), (None, third), (None, third),
        (8, None), (8, None), (9, ""), (None, " "),
    )
    docs = docs.selectExpr("*", "'x' as row", "'y' as `group`")
    rows = drop_near_copies(spark, docs, "").collect()
    kept = sorted((str(r.doc_id), r.text or "") for r in rows)
    assert kept == sorted([("3", near), ("3", other), ("None", third), ("8", ""), ("8", ""), ("9", ""), ("None", " ")])
    assert {(r.row, r.group) for r in rows} == {("x", "y")}


def test_a_column_called_copy_outlives_the_mix(spark):
    docs = table(spark, *((i, "word " * 20) for i in range(200))).selectExpr("*", "'x' as copy", "'y' as _order")
    mixed = mix_sources(docs, source_rates(docs))
    assert mixed.columns == [*docs.columns, "copy_"] and mixed.where("copy = 'x' and _order = 'y'").count() > 100
    assert mix_to_target_shares(spark, docs, "").columns == docs.columns


def test_repeats_are_counted_exactly_in_a_very_long_text(spark):
    numbers = " ".join(map(str, range(1_000_000)))
    counts = text_counts(table(spark, (1, f"{numbers} a b c d e f a b c d e")))
    assert counts.first().n_repeat_words == 10


def test_pieces_without_ids_are_packed_in_many_groups(spark):
    pieces = spark.range(4000).selectExpr("cast(null as long) as doc_id", "0 as piece", "500L as length")
    rows = pack_pieces(pieces, group_pieces=500).selectExpr("sequence_id % 8 as `group`").groupBy("group").count().collect()
    assert len(rows) == 8 and max(r["count"] for r in rows) < 700


def test_stages_take_documents_to_sequences(spark, tmp_path):
    good, copy, bad = [prose(i) for i in range(40)], prose(0) + " end", "$$$ ### " * 30
    docs = table(spark, *enumerate([*good, copy, *(f"{bad}{i}" for i in range(40))]))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.range(81).selectExpr("id as doc_id", "cast(id <= 40 as int) as quality")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} <= set(range(40)) and len({r.doc_id for r in packed}) > 15
    ends = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 2048


@pytest.mark.parametrize("stage", [drop_repeated_lines, drop_near_copies, mix_to_target_shares, pack_sequences])
def test_no_documents_give_none(spark, stage):
    assert stage(spark, table(spark, (1, "")).limit(0), "").count() == 0
