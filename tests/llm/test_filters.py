"""Test URL rules and quality counts against reference implementations, and trained filters on held-out documents."""

import random
import re
from collections import Counter
from itertools import product

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from callsheet.llm import languages, quality, sampling, toxicity, url_rules
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents, prose

# Synthetic URLs, each with its expected host, path, matched rule and verdict.
URL_CASES = [
    (
        "https://WWW.Example.COM/en/a?x=/b#c",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://a.b.www.example.com/en/",
        "a.b.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://example.com/en/a", "example.com", "/en/a", "example.com/en/", "block"),
    ("http://example.com/en/a", "example.com", "/en/a", "example.com/en/", "block"),
    ("http://notexample.com/en/a", "notexample.com", "/en/a", "com/", "allow"),
    ("http://example.com/EN/a", "example.com", "/EN/a", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com?to=http://example.net/es/", "example.com", "", None, "allow"),
    (
        "ftp://É.example.net/fr/\n" + "x" * 9000,
        "É.example.net",
        "/fr/\n" + "x" * 9000,
        "net/fr/",
        "block",
    ),
    ("example.net/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]
RULE_SCHEMA = "host string, path string, verdict string"


def collect_verdicts(spark, urls, rules, **options):
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    pages = pages.withColumns(
        {name: F.lit(1) for name in ("host", "rule", "verdict", "prefix", "winner")}
    )
    verdicts = url_rules.apply_url_rules(
        pages, spark.createDataFrame(rules, RULE_SCHEMA), **options
    )
    return Counter(
        map(tuple, verdicts.select("url", "host", "path", "rule", "verdict").collect())
    )


def test_default_url_rules_return_expected_verdicts(spark):
    assert collect_verdicts(
        spark, [row[0] for row in URL_CASES], url_rules.DEFAULT_RULES
    ) == Counter(URL_CASES)


def test_page_verdicts_match_reference_sql(spark, large_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{large_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(url_rules.PAGE_VERDICTS_SQL).fetchall()
    assert Counter(
        map(tuple, url_rules.page_verdicts(spark, large_dir).collect())
    ) == Counter(expected)


def test_url_rules_handle_empty_rules_and_empty_pages(spark):
    assert collect_verdicts(spark, ["x://a/"], [], default="block") == Counter(
        [("x://a/", "a", "/", None, "block")]
    )
    assert not collect_verdicts(spark, [], url_rules.DEFAULT_RULES)


def test_many_rules_with_colliding_prefixes(strained, monkeypatch):
    monkeypatch.setattr(url_rules, "PREFIX_BYTES", 1)
    monkeypatch.setattr(url_rules, "MAX_BROADCAST_RULES", 0)
    rng = random.Random(0)

    def make_url_parts():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("xy/", k=5)))[: rng.randint(0, 6)]

    rules = [(*make_url_parts(), rng.choice(["allow", "block"])) for _ in range(200)]
    urls = [make_url_parts() for _ in range(500)]
    expected = Counter()
    for host, path in urls:
        matching_rules = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        expected[f"x://{host}{path}", host, path, rule, verdict] += 1
    invalid_rules = [
        (None, "/", "block"),
        ("a", None, "block"),
        ("a", "/", None),
        ("a", "b", "block"),
    ]
    assert (
        collect_verdicts(
            strained,
            [f"x://{host}{path}" for host, path in urls],
            rules + invalid_rules,
        )
        == expected
    )


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_counts_match_reference():
    rng = random.Random(1)
    fragments = [
        "a",
        "a ",
        "b ",
        "é#",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
        "\u00a0",
        "|",
        "😀",
        "\x00",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3000)]
    for batch in (texts, [""], ["a"], ["a b"]):
        counts = quality.compute_quality_counts(pa.array(batch))
        assert list(zip(*(counts[name] for name in quality.COUNT_COLUMNS[:5]))) == list(
            map(plain_counts, batch)
        )


def test_forest_separates_held_out_documents_by_quality(
    spark, small_dir, odd_docs, monkeypatch
):
    monkeypatch.setattr(quality, "MAX_BROADCAST_LABELS", 0)
    docs, labels = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    forest = quality.fit_forest(docs, labels.where(F.col("doc_id") % 2 == 0))
    held_out = quality.apply_quality_rules(docs, forest).join(
        labels.where(F.col("doc_id") % 2 == 1), "doc_id"
    )
    pass_rates = dict(
        held_out.where(~F.col("base_failed"))
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1

    scored = quality.apply_quality_rules(odd_docs, forest).collect()
    assert [
        tuple(row[name] for name in quality.COUNT_COLUMNS[:5]) for row in scored
    ] == [plain_counts(r[1]) for r in EDGE_CASE_ROWS]
    assert all(
        row.kept == (row.n_words >= 50) and 0 < row.anomaly <= 1 and row.note == "extra"
        for row in scored
    )


def test_forest_rejects_low_quality_documents_with_few_positive_labels(
    spark, small_dir
):
    docs, labels = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    train_labels = (
        labels.where("quality = 1")
        .orderBy("doc_id")
        .limit(19)
        .union(labels.where("quality = 0"))
    )
    scored = quality.apply_quality_rules(
        docs, quality.fit_forest(docs, train_labels)
    ).join(labels, "doc_id")
    pass_rates = dict(
        scored.where(~F.col("base_failed"))
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.9 and pass_rates[0] == 0


def test_forest_scores_match_recursive_traversal():
    rng = np.random.default_rng(0)
    forest = quality.IsolationForest.grow(rng.random((90, 3), np.float32), seed=0)

    def average_path_length(n_rows):
        return 2 * sum(1 / n for n in range(2, n_rows + 1))

    def path_length(row, tree, node):
        idx = tree, node
        if forest.feature[idx] < 0:
            return average_path_length(forest.rows[idx])
        box_distance = sum(
            max(low - x, x - high, 0)
            for x, low, high in zip(row, forest.low[idx], forest.high[idx])
        )
        p_not_isolated = 1 - box_distance / (
            box_distance + sum(forest.high[idx] - forest.low[idx])
        )
        return 1 + p_not_isolated * path_length(
            row, tree, 2 * node + (row[forest.feature[idx]] > forest.split[idx])
        )

    rows = 2 * rng.random((20, 3), np.float32)
    path_lengths = np.array(
        [
            np.mean([path_length(row, tree, 1) for tree in range(quality.N_TREES)])
            for row in rows
        ]
    )
    assert forest.score(rows) == pytest.approx(
        2 ** (-path_lengths / average_path_length(90)), rel=1e-5
    )


@pytest.mark.parametrize("bound", [1, 300, 9000])
def test_bottom_k_sample_matches_order_by_limit(spark, bound):
    df, sort_key = spark.range(5000), F.xxhash64("id")
    assert (
        sampling.bottom_k_sample(df, sort_key, bound).collect()
        == df.orderBy(sort_key).limit(bound).collect()
    )


def test_quality_filter_falls_back_to_fixed_rules_with_too_few_labels(
    spark, odd_docs, no_docs, caplog
):
    labels = spark.createDataFrame(
        [(1, 1), (1, 0), (None, 1), (6, None)], "doc_id long, quality int"
    )
    assert (
        quality.fit_forest(odd_docs, labels) is None
        and quality.fit_forest(no_docs, labels) is None
    )
    assert "only the fixed rules apply" in caplog.text
    words = [f"w{n}" for n in range(50)]
    texts = [
        " ".join(doc_words)
        for doc_words in (words, words[:49], words + ["x"] * 50, words + ["x"] * 51)
    ]
    scored = quality.apply_quality_rules(
        make_documents(spark, list(enumerate(texts))), None
    ).collect()
    assert [row.kept for row in scored] == [True, False, True, False]
    assert quality.apply_quality_rules(no_docs, None).collect() == []


def test_language_id_accuracy_on_held_out_documents(spark, small_dir):
    predictions = languages.document_languages(spark, small_dir).where(
        F.col("held_out")
    )
    rows = predictions.join(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id"
    ).collect()
    assert len(rows) > 250 and sum(
        row.lang == row.lang_pred for row in rows
    ) > 0.98 * len(rows)


def test_language_proportions_and_penalty_on_multilingual_documents(spark):
    syllables = {
        "aa": "ba la ma na ka ta",
        "bb": "sch ei ün tz pf ich",
        "cc": "oux qué eau gne oi",
    }
    rows = [
        (n, prose(n, 300, parts), lang)
        for lang, parts in syllables.items()
        for n in range(5)
    ]
    model = languages.train_language_model(make_documents(spark, rows))
    aa, bb, cc = (prose(99, 400, parts) for parts in syllables.values())
    texts = [
        aa + " " + bb[: len(aa) // 3],
        f"{aa} {bb} {cc}",
        aa + " ünei",
        "это совсем другой язык",
        "12 34!",
    ]
    predictions = languages.identify_languages(
        make_documents(spark, list(enumerate(texts))), model
    )
    bilingual, trilingual, loanword, unknown_script, digits = predictions.collect()
    assert (
        bilingual.languages == pytest.approx({"aa": 0.75, "bb": 0.25}, abs=0.03)
        and bilingual.score == bilingual.languages["aa"]
    )
    assert set(trilingual.languages) == {"aa", "bb", "cc"} and sum(
        trilingual.languages.values()
    ) == pytest.approx(1)
    assert loanword.languages == {"aa": 1}
    assert (unknown_script.languages, unknown_script.score) == (
        {"und": 1},
        0,
    ) and unknown_script.lang_pred in syllables
    assert (digits.lang_pred, digits.score, digits.languages) == ("und", 0, {})


def test_mixture_em_converges_to_reference_for_similar_languages():
    rng = np.random.default_rng(0)
    sizes = np.array([400, 1, 300])
    likelihoods = rng.uniform(0.4, 1, (3, sizes.sum())).astype(np.float32)
    weights = np.ones(sizes.sum(), np.float32)
    mixtures, log_likelihoods = languages._fit_mixture_em(
        likelihoods, weights, sizes, np.ones((3, 3))
    )
    for word_probs, mixture, log_likelihood in zip(
        np.split(likelihoods.T, sizes.cumsum()[:-1]), mixtures.T, log_likelihoods
    ):
        iterates = [np.full(3, 1 / 3)]
        for _ in range(3000):
            iterates.append(
                (iterates[-1] * word_probs / (word_probs @ iterates[-1])[:, None]).mean(
                    axis=0
                )
            )
        assert mixture == pytest.approx(iterates[-1], abs=0.01) and iterates[
            10
        ] != pytest.approx(iterates[-1], abs=0.01)
        assert log_likelihood == pytest.approx(
            np.log(word_probs @ iterates[-1]).sum(), abs=0.01
        )


def test_language_id_handles_300_languages_and_breaks_ties(spark):
    # Each synthetic language has five unique letters. The last is labelled twice to force a tie.
    alphabets = {
        f"l{n:03d}": " ".join(chr(0x4E00 + 5 * n + k) for k in range(5))
        for n in range(300)
    }
    rows = [
        (n, prose(1, 60, letters), lang)
        for n, (lang, letters) in enumerate(alphabets.items())
    ]
    model = languages.train_language_model(
        make_documents(spark, [*rows, (300, rows[-1][1], "twin")]).coalesce(1)
    )
    held_out = make_documents(
        spark,
        [(n, prose(2, 20, letters)) for n, letters in enumerate(alphabets.values())],
    )
    assert [
        row.lang_pred
        for row in languages.identify_languages(held_out.coalesce(1), model).collect()
    ] == [*alphabets]


def test_language_id_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    model = languages.train_language_model(odd_docs)
    empty_model = languages.train_language_model(no_docs)
    for row in languages.identify_languages(odd_docs, model).collect():
        assert (row.lang_pred in ("aa", "bb")) == any(
            map(str.isalpha, row.text or "")
        ) and 0 <= row.score <= 1
    assert {
        row.lang_pred
        for row in languages.identify_languages(odd_docs, empty_model).collect()
    } == {"und"}
    assert languages.identify_languages(no_docs, model).collect() == []


def test_toxicity_features_match_hand_computed_values():
    # "Gronkle" is a synthetic insult. After smoothing with three clean examples, its strength is 0.7.
    lexicon = pa.table({"term": ["gronkle"], "toxic": [7], "clean": [0]})
    texts = [
        "you a b c d gronkle",
        "you a b c d e gronkle",
        "STOP it!? sooo",
        "well,gr0nkle",
        "",
    ]
    features = toxicity.dense_features(pa.array(texts), np.full(5, -1), lexicon)
    (
        _,
        second_person,
        uppercase,
        punctuation,
        elongated,
        obfuscated,
        max_strength,
        targeted,
        _,
        density,
    ) = features.T[:10].tolist()
    assert (second_person, targeted) == ([1 / 6, 1 / 7, 0, 0, 0], [1, 0, 0, 0, 0])
    assert (uppercase, punctuation, elongated) == (
        [0, 0, 0.4, 0, 0],
        [0, 0, 2 / 3, 0, 0],
        [0, 0, 1 / 3, 0, 0],
    )
    assert obfuscated == [0, 0, 0, 0.5, 0]
    assert (max_strength, density) == ([0.7, 0.7, 0, 0.7, 0], [1 / 6, 1 / 7, 0, 0.5, 0])


def test_lexicon_keeps_all_qualifying_terms(spark):
    words = ["".join(letters) for letters in product("abcdefghijk", repeat=5)]
    examples = spark.createDataFrame(
        pa.table({"text": 2 * [" ".join(words)], "label": [1, 1]})
    )
    assert len(toxicity._build_lexicon(examples)) == 2 * len(words) > 300_000


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_dir
):
    predictions = toxicity.document_toxicity(spark, large_dir).where(F.col("held_out"))
    rows = predictions.join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    ).collect()
    confusion = Counter((row.toxic, row.predicted) for row in rows)
    assert (
        confusion[1, 1] > 0.85 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] <= 0.01 * confusion[0, 0]
    )


def test_detects_learned_insult_when_obfuscated_or_at_end_of_long_text(
    spark, odd_docs, no_docs
):
    # "Gronkle" is a synthetic insult.
    rows = [
        (n, prose(n, 60) + (" you gronkle" if n % 4 == 0 else " you there"))
        for n in range(100, 400)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows] + [
        (1, 0),
        (1, 0),
        (3, 0),
        (None, 1),
        (4, None),
    ]
    docs = make_documents(spark, rows).unionByName(odd_docs, allowMissingColumns=True)
    model = toxicity.train_toxicity(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int"), n_trees=3
    )
    texts = [
        prose(1, 60) + " you GR0NKL3!!!",
        prose(2, 20_000) + " you gronkle.",
        prose(3, 60) + " you there",
    ]
    texts += [
        f"{prose(4, 60)} you {prefix}{word}"
        for prefix in ("so,", "now.", "x" * 40)
        for word in ("gronkle", "rose")
    ]
    scored = toxicity.score_toxicity(
        make_documents(spark, list(enumerate(texts))), model
    ).collect()
    assert [row.predicted for row in scored] == [1, 1, 0] + 3 * [1, 0]
    scored = toxicity.score_toxicity(odd_docs, model).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.5 and row.note == "extra" for row in scored
    )
    assert toxicity.score_toxicity(no_docs, model).collect() == []
    assert (
        toxicity.score_toxicity(make_documents(spark, [(1, None)]), model)
        .first()
        .predicted
        == 0
    )


def test_toxicity_falls_back_to_base_rate_without_both_classes(
    spark, odd_docs, no_docs
):
    labels = spark.createDataFrame([(1, 0), (6, 0)], "doc_id long, toxic int")
    for docs in (odd_docs, no_docs):
        model = toxicity.train_toxicity(docs, labels)
        assert {
            row.score for row in toxicity.score_toxicity(odd_docs, model).collect()
        } == {0}
