"""Quality rules, URL rules, toxicity and decontamination. All spam and toxic text is synthetic."""

import math
import random
import re
import time
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwheel.llm import decontamination, quality_rules, url_filter
from cartwheel.llm.decontamination import PhraseIndex, drop_contaminated
from cartwheel.llm.deobfuscation import Restorer, fit_language_model, build_lattice
from cartwheel.llm.quality_rules import BAD, GOOD, assess_quality, fit_label_model
from cartwheel.llm.toxicity import fit_toxicity
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    create_df,
    sort_rows,
    make_edge_case_corpus,
    generate_text,
    create_df_with_conflicting_columns,
    words,
)
from tests.support import get_query_plan

ROWS = make_edge_case_corpus()
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_quality_metrics_match_brute_force(spark):
    rows = [*ROWS, (1, "a b c d e f g h x a b c d e f g h\n#*$%&|<>!\n \n \n#*$%&|<>!")]
    actual = assess_quality(create_df_with_conflicting_columns(spark, rows)).collect()
    assert_columns_preserved(actual, "n_words")
    assert sort_rows(
        (row.doc_id, row.text, *(row[c] for c in COUNT_COLUMNS)) for row in actual
    ) == (
        sort_rows((*row, *brute_force.compute_quality_counts(row[1])) for row in rows)
    )
    for row in actual:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert 0 <= row.quality <= 1 and not (row.kept and row.base_failed)

    vote_matrix = [
        tuple(row.votes[rule.name] for rule in quality_rules.RULES) for row in actual
    ]
    model = fit_label_model(Counter(vote_matrix), len(quality_rules.RULES))

    def compute_likelihood(votes: tuple, label: int, accuracies: tuple) -> float:
        return math.prod(
            a if v == label else 1 - a for v, a in zip(votes, accuracies) if v
        )

    for row, votes in zip(actual, vote_matrix):
        p_good = model.good_share * compute_likelihood(
            votes, GOOD, model.accuracy_on_good
        )
        p_bad = (1 - model.good_share) * compute_likelihood(
            votes, BAD, model.accuracy_on_bad
        )
        assert row.quality == pytest.approx(p_good / (p_good + p_bad))


def test_drops_spam_but_keeps_document_with_one_bad_vote(spark):
    rng = random.Random(0)
    clean = [generate_text(rng, 120) for _ in range(150)]
    spam = [
        *(" ".join(f"{word}$$$" for word in words(rng, 90)) for _ in range(10)),
        *(" ".join(f"{word.upper()}!!" for word in words(rng, 90)) for _ in range(10)),
        *(
            " ".join(word for word in words(rng, 15) for _ in range(6))
            for _ in range(10)
        ),
    ]
    poem = generate_text(rng, 120).replace(".", "")
    scored = assess_quality(
        create_df(spark, list(enumerate([*clean, *spam, poem])))
    ).collect()
    assert {row.text for row in scored if row.kept} == {*clean, poem}
    assert next(row for row in scored if row.text == poem).votes["line_ends"] == BAD


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(1)
    accuracies = (0.95, 0.9, 0.8, 0.7, 0.55)
    pattern_counts: dict[tuple, int] = {}
    for _ in range(40_000):
        label = GOOD if rng.random() < 0.7 else BAD
        predictions = [
            label if rng.random() < accuracy else -label for accuracy in accuracies
        ]
        votes = tuple(prediction * (rng.random() < 0.8) for prediction in predictions)
        pattern_counts[votes] = pattern_counts.get(votes, 0) + 1
    model = fit_label_model(pattern_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)


def test_label_model_scores_entire_clean_corpus_as_good():
    n_rules = len(quality_rules.RULES)
    pattern_counts = {
        (GOOD,) * n_rules: 90_000,
        (0, 0, *(GOOD,) * (n_rules - 2)): 10_000,
    }
    model = fit_label_model(pattern_counts, n_rules)
    assert all(model.posterior(votes) > 0.99 for votes in pattern_counts)


URL_CASES = {
    "http://x.net/": ("x.net", "/", "net/", "block"),
    "http://net/a": ("net", "/a", "net/", "block"),
    "http://x.net": ("x.net", "", None, "allow"),
    "http://x.net?/": ("x.net", "", None, "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "HTTP://WWW.Example.NET/en/1?q#f": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net:80/en/": ("example.net:80", "/en/", None, "allow"),
    "http://casino.example.net/en/": (
        "casino.example.net",
        "/en/",
        "example.net/en/",
        "allow",
    ),
    "http://big-casino.example.org/": ("big-casino.example.org", "/", None, "block"),
    "http://casinos.example.org/casino": (
        "casinos.example.org",
        "/casino",
        None,
        "allow",
    ),
    "http://a.org/?to=http://x.net/": ("a.org", "/", None, "allow"),
    "http://É.org/ad/x/Banner.gif": ("É.org", "/ad/x/Banner.gif", None, "block"),
    "http://a.org/ad/own/banner.gif": ("a.org", "/ad/own/banner.gif", None, "allow"),
    "http://a.org/xpopupx\n": ("a.org", "/xpopupx\n", None, "block"),
    f"http://{'a.' * 20_000}net/": (f"{'a.' * 20_000}net", "/", "net/", "block"),
    "x.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_url_rules(spark):
    sites = [
        ("net", "/", "block"),
        ("example.net", "/en/", "allow"),
        (None, "/", "block"),
    ]
    patterns = [
        ("||casino^", "block"),
        ("/ad/*/banner.", "block"),
        ("/own/", "allow"),
        ("popup", "block"),
        ("a.org", None),
    ]
    sites = create_df(spark, sites, "host string, path string, verdict string")
    patterns = create_df(spark, patterns, "pattern string, verdict string")
    return url_filter.compile_site_rules(sites).union(
        url_filter.compile_pattern_rules(patterns)
    )


def test_url_filter_applies_highest_priority_rule(cluster_like):
    rows = [(None, url, "own", "own") for url in URL_CASES] * 2
    pages_df = create_df(
        cluster_like, rows, "page_id long, url string, address string, host string"
    )
    actual = url_filter.filter_urls(pages_df, make_url_rules(cluster_like)).collect()
    assert len(actual) == len(rows) and {row.address for row in actual} == {"own"}
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in actual
    } == URL_CASES


def test_url_filter_preserves_headers_for_skewed_url(cluster_like):
    rows = [(i, "https://example.net/en/home", {"etag": str(i)}) for i in range(300)]
    pages_df = create_df(
        cluster_like, rows, "page_id long, url string, headers map<string, string>"
    )
    actual = (
        url_filter.filter_urls(pages_df, make_url_rules(cluster_like))
        .orderBy("page_id")
        .collect()
    )
    assert [row[:3] for row in actual] == rows
    assert {(row.rule, row.verdict) for row in actual} == {
        ("example.net/en/", url_filter.ALLOW)
    }


def test_rule_index_matches_brute_force_on_thousands_of_rules(spark):
    rng = random.Random(9)
    names = ["".join(letters) for letters in product("ab1", repeat=3)]

    def sample_string(*templates: str) -> str:
        return re.sub("N", lambda _: rng.choice(names), rng.choice(templates))

    templates = ("||N.N^", "||N-N.", "/N/N/", "/N/*^N=", "^N=N^", "N/N/N", ".N/N*N/N")
    patterns = {
        sample_string(*templates): rng.choice(["allow", "block", "block"])
        for _ in range(4_000)
    }
    host_paths = [
        (sample_string("N.N"), sample_string("/N", "/a", "/")) for _ in range(300)
    ]
    sites = {host_path: rng.choice(["allow", "block"]) for host_path in host_paths}
    urls = [
        sample_string("http://N.N/N", "https://N-N.N/N/N?N=N", "x://N.N.N/N/N/N#N")
        for _ in range(300)
    ]
    operators = {"*": ".*", "^": "(?:[^a-z0-9]|$)", "||": "^(?:[^/?#]*[._-])?"}
    compiled = {
        pattern: re.compile(
            re.sub(r"\|\||\W", lambda m: operators.get(m[0], f"\\{m[0]}"), pattern)
        )
        for pattern in patterns
    }

    def get_expected_verdict(url: str) -> str:
        address = url.partition("://")[2]
        host, path = re.match("([^/]*)([^?#]*)", address).groups()
        site_matches = [
            (len(rule_host + path_prefix), verdict)
            for (rule_host, path_prefix), verdict in sites.items()
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        pattern_verdicts = [
            patterns[pattern]
            for pattern, regex in compiled.items()
            if regex.search(address)
        ]
        return (
            max(site_matches)[1]
            if site_matches
            else min(pattern_verdicts, default="allow")
        )

    site_rows = [(*site, verdict) for site, verdict in sites.items()]
    sites_df = create_df(spark, site_rows, "host string, path string, verdict string")
    rules_df = url_filter.compile_site_rules(sites_df)
    patterns_df = create_df(
        spark, list(patterns.items()), "pattern string, verdict string"
    )
    pages_df = create_df(spark, [(url,) for url in urls], "url string")
    actual = url_filter.filter_urls(
        pages_df, rules_df.union(url_filter.compile_pattern_rules(patterns_df))
    ).collect()
    assert (
        len(patterns) > 3_000
        and 50 < sum(row.verdict == "block" for row in actual) < 250
    )
    assert {row.url: row.verdict for row in actual} == {
        url: get_expected_verdict(url) for url in urls
    }


def test_rules_are_indexed_by_rarest_token(spark):
    probes_df = create_df(
        spark, [("net",)] * 3 + [("en",), ("en",), ("example",)], "token string"
    )
    token_by_rule = dict(
        url_filter.index_rules(make_url_rules(spark), probes_df)
        .select("rule", "token")
        .collect()
    )
    expected = {"example.net/en/": "example", "||casino^": "casino", "popup": ""}
    assert {rule: token_by_rule[rule] for rule in expected} == expected


INSULTS = ("snotbag", "dimwit", "toadlike")


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(2)
    return [
        (
            i,
            f"{generate_text(rng, 40)} {rng.choice(INSULTS) * toxic} {generate_text(rng, 20)}",
            toxic,
        )
        for i, toxic in enumerate([1, 0, 0, 0, 0] * 80)
    ]


@pytest.fixture(scope="module")
def restorer(spark, labelled) -> Restorer:
    return Restorer(fit_language_model(create_df(spark, [row[:2] for row in labelled])))


@settings(deadline=None)
@given(st.text("dimt1$! .", min_size=1, max_size=7), st.booleans())
def test_viterbi_finds_minimum_cost_path(restorer, span, is_spaced):
    costs = restorer.costs.reshape([29] * 4)

    def compute_path_cost(path: tuple) -> float:
        cost = sum(edit_cost for _, edit_cost in path)
        for word in re.findall("[a-z0-9]+", "".join(output for output, _ in path)):
            char_ids = [0, 0, 0, *(27 if c.isdigit() else ord(c) - 96 for c in word), 0]
            cost += sum(
                float(costs[ngram])
                for ngram in brute_force.sliding_windows(char_ids, 4)
            )
        return cost

    min_cost = min(map(compute_path_cost, product(*build_lattice(span, is_spaced))))
    assert restorer.viterbi(build_lattice(span, is_spaced))[0] == pytest.approx(
        min_cost
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from([*"dim1!_.,“é  ", "d ", "i ", "w1t"])).map("".join)
    )
)
def test_batch_deobfuscation_matches_per_text_results(restorer, texts):
    batch = restorer.restore_all(pa.array([*texts, None], pa.string()))
    assert batch.to_pylist() == [*map(restorer.restore, texts), ""]


@pytest.mark.parametrize("unit", ["! ", "!", "a!", "$ "])
def test_deobfuscates_megabyte_of_symbols_in_linear_time(restorer, unit):
    start_time = time.monotonic()
    restorer.restore_all(pa.array([unit * (2**20 // len(unit))]))
    assert time.monotonic() - start_time < 60


def test_restores_obfuscated_words(restorer, labelled):
    expected = {
        "a d1mw1t, that": "a dimwit, that",
        "$n07b@g!": "snotbag!",
        "t0ad1ike": "toadlike",
        "the d i m w i t kalomi": "the dimwit kalomi",
        "a d i m w i t !": "a dimwit!",
        "d i m w i t  s n o t b a g": "dimwit snotbag",
        "s.n.o.t.b.4.g": "snotbag",
        "Diiiimwiiittt": "Dimwit",
    }
    assert {text: restorer.restore(text) for text in expected} == expected
    plain = f"{labelled[0][1]} 2025 costs $5 😀"
    assert restorer.restore(plain) == plain


def test_deobfuscates_doubled_letters_wide_separators_and_leading_symbols(
    spark, labelled
):
    # The texts and their obfuscated forms are synthetic test data.
    plain = "good, a stupid idiot will pass"
    rows = [*(row[:2] for row in labelled), *[(None, plain)] * 50]
    deobfuscator = Restorer(fit_language_model(create_df(spark, rows)))
    expected = {
        "stuupid": "stupid",
        "i. d. i. o. t": "idiot",
        "s - t - u - u - p - i - d": "stupid",
        "you !diot!": "you idiot!",
        "pa$$": "pass",
        plain: plain,
    }
    assert {text: deobfuscator.restore(text) for text in expected} == expected


def test_toxicity_model_classifies_held_out_and_obfuscated_text(spark, labelled):
    edge_case_labels = [(None, 1), (1, None), (0, 0), (9_999, 1)]
    train_labels = [(i, toxic) for i, _, toxic in labelled[:300]]
    labels_df = create_df(
        spark, train_labels + edge_case_labels, "doc_id long, toxic int"
    )
    model = fit_toxicity(
        create_df(spark, [row[:2] for row in labelled] + ROWS[-12:]), labels_df
    )

    long_text = generate_text(random.Random(3), 30_000)
    toxic_texts = ["you $n07b@g", "D I M W I T", f"{long_text} toooadlike"]
    expected = {text: bool(label) for _, text, label in labelled[300:]}
    expected |= dict.fromkeys(toxic_texts, True) | dict.fromkeys(
        [long_text, "", None], False
    )
    rows = [(None, text) for text in expected] * 2
    actual = model.score(create_df_with_conflicting_columns(spark, rows)).collect()
    assert len(actual) == 2 * len({(row.text, row.score) for row in actual})
    assert_columns_preserved(actual, "score")
    assert {row.text: row.score >= 0.5 for row in actual} == expected
    assert all(0 < row.score <= 1 for row in actual)


def make_benchmark_items() -> list[tuple]:
    rng = random.Random(4)
    long_texts = [text for _, text in ROWS if len(brute_force.words(text)) > 60]
    source_texts = rng.sample(long_texts, 12)
    quotes = [brute_force.words(text)[5 : rng.randint(10, 45)] for text in source_texts]
    gapped_quote = [
        word for i, word in enumerate(brute_force.words(long_texts[0])[:22]) if i % 9
    ]
    texts = [
        *(", ".join(quote).encode().upper().decode() for quote in quotes),
        " ".join(gapped_quote),
    ]
    edge_cases = [
        (100, "ONE"),
        (100, "echo " * 20),
        (7, "two one one"),
        (None, "again and"),
    ]
    return [*enumerate(texts), *edge_cases, *edge_cases[:1], (101, None), (102, "?")]


@pytest.mark.parametrize("slop", [0, 2])
def test_contamination_matches_brute_force(spark, slop):
    items = make_benchmark_items()
    index = PhraseIndex(create_df_with_conflicting_columns(spark, ROWS))
    actual_df = index.contamination(
        create_df(spark, items, "item_id long, text string"), slop=slop
    )
    assert sort_rows(actual_df.drop("text_hash").collect()) == sort_rows(
        brute_force.contamination(ROWS, items, slop=slop)
    )


def test_search_results_are_independent_of_block_size(spark):
    index = PhraseIndex(create_df(spark, ROWS))
    items_df = create_df(spark, make_benchmark_items(), "item_id long, text string")
    items_df = (
        items_df.filter(F.col("item_id") < 100).dropDuplicates(["item_id"]).cache()
    )
    single_block, multi_block = (
        index.search(items_df, block_bytes=size).collect() for size in (2**20, 700)
    )
    assert single_block and sort_rows(single_block) == sort_rows(multi_block)


def test_searching_20mb_benchmark_uses_one_scan_and_no_shuffle(spark, monkeypatch):
    index = PhraseIndex(create_df(spark, ROWS))
    plans = []
    original_stored = decontamination.stored

    def capture_plan(df):
        plans.append(get_query_plan(df, "simple"))
        return original_stored(df)

    monkeypatch.setattr(decontamination, "stored", capture_plan)
    filler_df = spark.range(20_000).selectExpr(
        "id", "repeat(concat(md5(string(id)), ' '), 32)"
    )
    items_df = create_df(spark, [(-1, "two one")], "item_id long, text string").union(
        filler_df
    )
    assert [row.item_id for row in index.search(items_df).collect()] == [-1]
    assert (
        len(plans) == plans[0].count("FileScan") == 1
        and "hashpartitioning" not in plans[0]
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    phrase = " ".join(words(random.Random(5), 13))
    at_threshold, below_threshold = (
        f"{phrase}{' filler' * count}" for count in (247, 248)
    )
    rows = [(1, at_threshold), (1, below_threshold), (None, phrase), (None, None)]
    benchmark_df = create_df(spark, [(0, phrase)], "item_id long, text string")
    actual = drop_contaminated(
        create_df_with_conflicting_columns(spark, rows), benchmark_df
    ).collect()
    assert_columns_preserved(actual)
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        [(1, below_threshold), (None, None)]
    )
