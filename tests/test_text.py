"""Cleaning, folding and tokenising rules, on hand-made rows and random text."""

from __future__ import annotations

import brute
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sabia.functions import text as T
from sabia.sources.lookups import stopword_set, watchlist_terms

# (input, repaired, as written)
CLEANING_CASES = [
    ("Ótimo dia, CORAÇÃO!", "otimo dia, coracao!", "otimo dia, coracao!"),
    ("cora&ccedil;&atilde;o", "coracao", "corao"),
    ("hist&oacute;ria", "historia", "hist ria"),
    ("&Aacute;gua", "agua", ";gua"),
    ("av&ocirc;", "avo", "av&ocirc;"),
    ("&aelig;on", "on", "&aelig;on"),
    ("&Ouml;l", "ol", "ol"),
    ("bom\ndia", "bomdia", "bomdia"),
    ('veja <a href="x">isto</a> <b>agora</b>', "veja  agora", "veja  agora"),
    ('<A HREF="x">isto</A>', "isto", "isto"),
    ("a &lt; b &gt; c", "a  c", "a  c"),
    ("&amp;lt; &amp;quot;x", "&lt; x", "&lt; x"),
    ("bom&nbsp;dia", "bom dia", "bom dia"),
    ("bom\xa0dia", "bomdia", "bomdia"),
    ("Straße \U0001F600 1º", "strae  1", "strae  1"),
    ("&#233; &middot;", "&#233; &middot;", "&#233; &middot;"),
    ("", "", ""),
    (None, None, None),
]


def test_clean_text_both_modes(spark):
    df = spark.createDataFrame([(c[0],) for c in CLEANING_CASES], "t string")
    rows = df.select(T.clean_text(F.col("t")).alias("r"),
                     T.clean_text(F.col("t"), "as_written").alias("w")).collect()
    for (text, repaired, written), row in zip(CLEANING_CASES, rows):
        assert row["r"] == repaired, text
        assert row["w"] == written, text


def test_entity_rules_order_and_count():
    rules = T.entity_rules()
    assert len(rules) == 68
    assert rules[0] == ("&Aacute;", "Á")
    names = [p for p, _ in rules]
    assert names.index("&amp;") < names.index("&quot;")
    assert dict(rules)["&quot;"] == "" and dict(rules)["&nbsp;"] == " "


def test_decode_keeps_everything_else(spark):
    df = spark.createDataFrame([("Ação &ccedil; &AElig; &ETH; &#233; &foo; <b>",)], "t string")
    out = df.select(T.decode_entities(F.col("t"))).first()[0]
    assert out == "Ação ç Æ Ð &#233; &foo; <b>"


def test_strip_control_and_markup(spark):
    df = spark.createDataFrame([("a\tb\r\nc‍de", "x <a href='u'>link</a> <i>y</i> &lt;b&gt;")],
                               "c string, m string")
    row = df.select(T.strip_control_chars(F.col("c")).alias("c"),
                    T.strip_markup(F.col("m")).alias("m")).first()
    assert row["c"] == "abcde"
    assert row["m"] == "x  y &lt;b&gt;"


def test_tokenize_golden(spark):
    cases = [
        ("nao gostei do filme, filme ruim", ["nao", "gostei", "filme", "filme", "ruim"]),
        ("rt @ana_silva #brasil2018 https://t.co/abc1de", ["ana", "silva", "brasil", "https", "abc"]),
        ("d'agua e' '''", ["d'agua", "'''"]),
        ("eu e tu", []),
        (None, []),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(T.tokenize(F.col("t"))).collect()]
    assert got == [toks for _, toks in cases]


def test_remove_stopwords_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(["nao", "gostei", "filme", "nao", "filme"],)], "t array<string>")
    got = df.select(T.remove_stopwords(F.col("t"), ["NAO", " filme"])).first()[0]
    assert got == ["gostei", "filme", "filme"]


def test_watchlist_lines_fuse(spark):
    lines = spark.createDataFrame([(2, "c, d,"), (1, "a,b")], "line_no int, line string")
    got = [(r.pos, r.term) for r in watchlist_terms(lines).orderBy("pos").collect()]
    assert got == [(0, "a"), (1, "bc"), (2, " d")]
    assert brute.watch_terms([(2, "c, d,"), (1, "a,b")]) == ["a", "bc", " d"]


def test_stopword_set_lowercases_and_keeps_spaces(spark):
    lines = spark.createDataFrame([(1, "Que"), (2, "que"), (3, " de "), (4, "")],
                                  "line_no int, word string")
    assert sorted(r.word for r in stopword_set(lines).collect()) == ["", " de ", "que"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(st.sampled_from(
    list("aAçÇãõéÉíóúÜñß &;<>/\n\t'#@_1") + ["&amp;", "&ccedil;", "&lt;", "<a x>", "</a>",
                                              "\U0001F600", "\xa0", "º"]),
    max_size=30).map("".join), min_size=1, max_size=8))
def test_clean_and_tokens_match_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(T.clean_text(F.col("t")).alias("c"),
                     T.tokenize(T.clean_text(F.col("t"))).alias("k")).collect()
    for text, row in zip(texts, rows):
        expected = brute.clean(text)
        assert row["c"] == expected
        assert row["k"] == brute.tokens(expected)
        assert row["c"].isascii() and row["c"] == row["c"].lower()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_clean_text_matches_plain_python_on_tables(spark, request, folder):
    import pyarrow.parquet as pq

    from sabia.plans import sentiment as S

    path = request.getfixturevalue(folder)
    source = pq.read_table(f"{path}/statuses.parquet", columns=["text"]).column("text").to_pylist()
    got = sorted((r.cleaned or "\0") for r in S.clean_text(spark, path).collect())
    assert got == sorted((brute.clean(t) or "\0") for t in source)
