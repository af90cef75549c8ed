"""Tests for the corpus pipeline, and for the predefined queries on sample and empty tables."""

import inspect
import random

import pytest

import corpus_pipeline
from cartwheel.crosscheck import load_statement
from cartwheel.llm import queries
from cartwheel.llm.deobfuscation import Restorer, fit_language_model
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    apply_random_edits,
    create_df,
    sort_rows,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.llm.tables import read_sample_rows, sha256, write_tables
from tests.support import assert_same_rows, connect_duckdb

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = [generate_text(rng, 200) for _ in range(30)] + [generate_text(rng, 30_000)]
    one_line = generate_text(rng, 200, line_words=200)
    benchmark_text = generate_text(rng, 30)
    rows = [
        *enumerate(clean),
        *[(40, None), (41, ""), (42, "spam$$$ " * 60)],
        *[(50, clean[0]), (51, f"{clean[1]}\n{generate_text(rng, 100)}")],
        *[
            (60, one_line),
            (60, one_line),
            (61, apply_random_edits(rng, one_line, 2)),
            (None, one_line),
        ],
        (70, f"{generate_text(rng, 100)} {benchmark_text}"),
        (None, apply_random_edits(rng, one_line, 2)),
    ]
    data_dir = write_tables(tmp_path, benchmark=[(0, benchmark_text)])
    docs_df = create_df_with_conflicting_columns(spark, rows)
    dropped_ids = []
    for stage_idx, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs_df, data_dir).write.parquet(
            str(tmp_path / f"stage{stage_idx}")
        )
        input_df = docs_df
        docs_df = spark.read.parquet(str(tmp_path / f"stage{stage_idx}"))
        assert docs_df.dtypes == input_df.dtypes
        dropped_df = input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        dropped_ids.append({row.doc_id for row in dropped_df.collect()})
    assert dropped_ids == [{40, 41, 42}, {50, None}, {60, 61, None}, {70}]

    actual = docs_df.collect()
    assert_columns_preserved(actual)
    assert {row.doc_id: row.text for row in actual} == {
        **dict(enumerate(clean)),
        51: dict(rows)[51].removeprefix(f"{clean[1]}\n"),
        60: one_line,
    }
    tokenized = corpus_pipeline.encode_tokens(spark, docs_df, data_dir).collect()
    assert sorted(row.doc_id for row in tokenized) == sorted(
        row.doc_id for row in actual
    )
    assert all(row.round_trip and row.n_tokens == len(row.ids) > 0 for row in tokenized)


def test_line_deduplication_recomputes_n_chars(spark):
    line = "one two three four five"
    rows = [(1, line, 0), (2, f"{line}\né", 0), (3, None, 0)]
    docs_df = create_df(spark, rows, "doc_id long, text string, n_chars int")
    actual = corpus_pipeline.cut_repeated_lines(spark, docs_df, "").collect()
    assert sorted(actual) == [(1, line, 23), (2, "é", 1), (3, None, None)]


def test_site_rules_take_precedence_over_default_patterns(spark, tmp_path):
    # The URLs are synthetic.
    expected = {
        "http://a.net/en/": ("net/", "block"),
        "http://casino.example.net/en/wp-admin/": ("example.net/en/", "allow"),
        "http://www.example.com/de/x": ("example.com/de/", "block"),
        "http://a.org/fr/search?q=x": ("org/fr/", "allow"),
        "http://a.org/en/search?lang=en&q=x": (None, "block"),
        "http://a.org/en/research?q=x": (None, "allow"),
        "http://a.org/tag/spades/page/9": (None, "block"),
        "http://adult.a.org/": (None, "block"),
        "http://adult-education.a.org/": (None, "allow"),
    }
    actual = queries.url_verdicts(
        spark, write_tables(tmp_path, pages=enumerate(expected))
    ).collect()
    assert [(row.rule, row.verdict) for row in sorted(actual)] == list(
        expected.values()
    )


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


def test_handles_blank_texts_without_labels_or_benchmark(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=[(1, None), (2, ""), (3, " ")])
    assert {
        row.score for row in queries.toxicity_scores(spark, data_dir).collect()
    } == {0.5}
    assert {
        row[1:] for row in queries.benchmark_overlap(spark, data_dir).collect()
    } == {(0, 0, 0, sha256(""), False)}


@pytest.mark.parametrize(
    "name", ["near_duplicates", "repeated_passages", "strongest_phrases"]
)
def test_matches_sql_on_sample_corpus(spark, shop, name):
    expected = connect_duckdb(shop).sql(load_statement(f"llm/{name}")).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, shop), expected)


def test_digests_match_brute_force_on_sample_corpus(spark, shop):
    rows = read_sample_rows(shop, "documents", "doc_id", "text")
    items = read_sample_rows(shop, "benchmark", "item_id", "text")
    expected = {
        queries.repeated_bytes: [
            (
                *counts,
                sha256(deduped_text),
                sum(n_words for *_, n_words in spans if n_words > 50),
            )
            for (*counts, deduped_text), spans in zip(
                brute_force.remove_duplicate_substrings(rows),
                brute_force.copied_spans(rows, 200),
            )
        ],
        queries.benchmark_overlap: [
            (
                *counts,
                len(item_ids),
                sha256(",".join(sorted(map(str, item_ids)))),
                is_contaminated,
            )
            for *counts, item_ids, is_contaminated in brute_force.contamination(
                rows, items
            )
        ],
    }
    for query, expected_rows in expected.items():
        assert sort_rows(query(spark, shop).collect()) == sort_rows(
            expected_rows
        ), query.__name__


def test_quality_verdicts_match_held_out_labels(spark, large_shop):
    labels = dict(read_sample_rows(large_shop, "labels", "doc_id", "quality"))
    scored = (
        queries.document_quality(spark, large_shop).filter("NOT base_failed").collect()
    )
    is_correct = [
        row.kept == bool(labels[row.doc_id]) for row in scored if row.doc_id in labels
    ]
    assert sum(is_correct) > 0.99 * len(is_correct)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_shop):
    labels = dict(read_sample_rows(large_shop, "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, large_shop).filter("held_out").collect()
    outcomes = [
        (row.predicted, labels[row.doc_id]) for row in scored if row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives > 0.9 * (true_positives + outcomes.count((0, 1)))
    assert true_positives > 0.9 * (true_positives + outcomes.count((1, 0)))


def test_sample_corpus_model_restores_letter_spaced_words(spark, large_shop):
    deobfuscator = Restorer(
        fit_language_model(spark.read.parquet(f"{large_shop}/documents.parquet"))
    )
    for word in ("pathetic", "worthless"):
        assert deobfuscator.restore(f"so {' '.join(word)} now") == f"so {word} now"
