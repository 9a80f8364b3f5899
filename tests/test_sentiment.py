"""Word scoring, the collector's filters and the reports built on its rows."""

from __future__ import annotations

import collections
import random

import brute
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sabia.operators import word_stats as W
from sabia.operators.filters import follow_filter, track_filter
from sabia.operators.sentiment import score_sentiment
from sabia.plans import sentiment as S


def _lookups(path):
    def rows(name):
        return pq.read_table(f"{path}/{name}.parquet").to_pylist()
    terms = brute.watch_terms([(r["line_no"], r["line"]) for r in rows("watchlist")])
    stops = [r["word"] for r in rows("stopwords")]
    pol = [(r["palavra"], r["negativo"], r["positivo"]) for r in rows("polarity_lexicon")]
    aff = [(r["palavra"], r["valencia_media"], r["alerta_media"]) for r in rows("affect_lexicon")]
    return rows("statuses"), terms, stops, pol, aff


def test_scoring_golden_case(spark):
    posts = spark.createDataFrame(
        [(1, "gostei filme filme"), (2, "eu e tu"), (3, "nao ruim"), (4, "talco")],
        "id long, descricao string")
    polarity = spark.createDataFrame([("gostei", 0, 1), ("ruim", 1, 0), ("ruim", 1, 0)],
                                     "palavra string, negativo int, positivo int")
    affect = spark.createDataFrame([("gostei", 7.5, 5.0), ("filme", 6.0, 4.5)],
                                   "palavra string, valencia_media double, alerta_media double")
    stops = spark.createDataFrame([("nao",)], "word string")
    got = collections.Counter(tuple(r) for r in score_sentiment(
        posts, "descricao", polarity, affect, stops).drop("descricao").collect())
    assert got == collections.Counter({
        (1, "gostei", 0, 1, 7.5, 5.0): 1,
        (1, "filme", None, None, 6.0, 4.5): 2,
        (3, "ruim", 1, 0, None, None): 2,
        (4, "talco", None, None, None, None): 1,
    })


def test_score_sentiment_rejects_clashing_columns(spark):
    df = spark.createDataFrame([(1, "x")], "palavra long, t string")
    empty = spark.createDataFrame([], "word string")
    with pytest.raises(ValueError):
        score_sentiment(df, "t", empty, empty, empty)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_backfill_matches_plain_python(spark, request, folder):
    path = request.getfixturevalue(folder)
    statuses, terms, stops, pol, aff = _lookups(path)
    expected = collections.Counter(brute.sentiment_rows(statuses, terms, stops, pol, aff))
    got = collections.Counter(
        (r.id, r.palavra, r.negativo, r.positivo, r.valencia_media, r.alerta_media,
         r.dt, r.hour, r.batch_ms) for r in S.sentiment_backfill(spark, path).collect())
    assert got == expected
    assert sum(expected.values()) > 0


def test_backfill_plan_stays_in_the_jvm(spark, small_dir):
    plan = S.sentiment_backfill(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    optimized = S.sentiment_backfill(spark, small_dir)._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert "EqualTo(user.lang,pt)" in plan or "(user#" in optimized


def test_track_filter_rules(spark):
    # made-up posts for the test
    posts = spark.createDataFrame([
        (1, "Eleição hoje #BRASIL"), (2, "só brasil"), (3, "@lula disse"),
        (4, "lula"), (5, None), (6, "a copa do mundo"), (7, "copa"), (8, "#brasil2")],
        "id long, text string")
    terms = spark.createDataFrame([(0, "eleicao #brasil"), (1, "@lula"), (2, "mundo copa"),
                                   (3, "  "), (4, "")], "pos int, term string")
    got = sorted(r.id for r in track_filter(posts, terms).collect())
    assert got == [1, 3, 6]
    bare = spark.createDataFrame([(0, "brasil")], "pos int, term string")
    assert sorted(r.id for r in track_filter(posts, bare).collect()) == [1, 2]


def test_long_watch_lists_track_the_same_posts(spark, small_dir):
    statuses = spark.read.parquet(f"{small_dir}/statuses.parquet")
    terms = S.load_terms(spark, small_dir)
    # invented terms that no post carries
    more = spark.range(10_001).select(F.lit(0).alias("pos"),
                                      F.concat(F.lit("zzterm"), "id").alias("term"))
    ids = lambda t: sorted(r.id for r in track_filter(statuses, t).select("id").collect())
    assert ids(terms.select("pos", "term").union(more)) == ids(terms)


def test_ten_thousand_terms_match_like_plain_python(spark, small_dir):
    from sabia.operators.filters import matched_terms, term_key, term_words

    texts = [r.text for r in spark.read.parquet(f"{small_dir}/statuses.parquet").select("text").limit(300).collect()]
    known = sorted({w for t in texts if t for w in brute.track_tokens(t)})
    rng = random.Random(7)
    # invented terms: most hold a word that no post has
    terms = [" ".join([*rng.choices(known, k=rng.randint(1, 3)), *([f"zz{i}"] if i % 50 else [])])
             for i in range(10_000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string") \
        .select("text", matched_terms(F.col("text"), terms).alias("terms")).collect()
    possible = [t for t in terms if " zz" not in t]
    assert any(r.terms for r in rows)
    for r in rows:
        assert sorted(r.terms or []) == sorted({term_key(term_words(t)) for t in possible if brute.tracked(r.text, [t])})


def test_follow_filter_emits_each_row_once(spark):
    posts = spark.createDataFrame([(1, 10, "x"), (2, 11, "tema"), (3, 10, "tema"), (4, 12, "y")],
                                  "id long, uid long, text string") \
        .withColumn("user", F.struct(F.col("uid").alias("id")))
    followed = spark.createDataFrame([(10, "a"), (10, "a"), (99, "gone")],
                                     "user_id long, screen_name string")
    terms = spark.createDataFrame([(0, "tema")], "pos int, term string")
    got = sorted(r.id for r in follow_filter(posts, followed, terms).collect())
    assert got == [1, 2, 3]


def test_reports_agree_with_plain_aggregation(spark, small_dir):
    words = S.sentiment_backfill(spark, small_dir).cache()
    rows = words.collect()
    per_id = collections.defaultdict(list)
    for r in rows:
        per_id[r.id].append(r)
    got = {r.id: r for r in W.tweet_sentiment(words).collect()}
    assert set(got) == set(per_id)
    for pid, rs in per_id.items():
        g = got[pid]
        assert g.words == len(rs)
        assert g.negative == sum(r.negativo or 0 for r in rs)
        assert g.polarity == g.positive - g.negative
        vals = [r.valencia_media for r in rs if r.valencia_media is not None]
        assert g.scored_words == len(vals)
        assert (g.valence is None) == (not vals)
        if vals:
            assert abs(g.valence - sum(vals) / len(vals)) < 1e-9
    top = W.top_words_daily(words).collect()
    by_day = collections.defaultdict(collections.Counter)
    for r in rows:
        if r.dt is not None:
            by_day[r.dt][r.palavra] += 1
    for r in top:
        ranked = sorted(by_day[r.dt].items(), key=lambda kv: (-kv[1], kv[0]))
        assert ranked[r.rank - 1] == (r.palavra, r.occurrences)
    words.unpersist()


@settings(max_examples=30, deadline=None)
@given(
    texts=st.lists(st.lists(st.sampled_from(
        ["copa", "Copa", "#copa", "@copa", "##copa", "x#copa", "copa_1", "copas", "mundo",
         "#mundo", " ", "\n", ",", "ção", "é", "brasil", "@@brasil", "2018", "_"]),
        max_size=8).map("".join), min_size=1, max_size=6),
    terms=st.lists(st.sampled_from(
        ["copa", "#copa", "@copa", "copa mundo", "Copa  #mundo", "#brasil", "brasil 2018",
         "ção", "x#copa", "@", "", " ", "copa_1"]), min_size=1, max_size=4))
def test_track_condition_matches_plain_python(spark, texts, terms):
    from sabia.operators.filters import normalized_terms, track_condition

    term_df = spark.createDataFrame([(t,) for t in terms], "term string")
    folded = [r.term for r in normalized_terms(term_df).collect()]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(F.coalesce(track_condition(F.col("text"), folded),
                                              F.lit(False))).collect()]
    assert got == [brute.tracked(t, terms) for t in texts]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_hashtag_sentiment_matches_plain_python(spark, request, folder):
    from sabia.plans import analytics

    path = request.getfixturevalue(folder)
    statuses, terms, stops, pol, aff = _lookups(path)
    kept = [r for r in statuses
            if (r["user"] or {}).get("lang") == "pt" and brute.tracked(r["text"], terms)]
    first = {}
    for r in kept:
        if r["id"] not in first or r["received_at"] < first[r["id"]]["received_at"]:
            first[r["id"]] = r
    words = collections.defaultdict(list)
    for w in brute.sentiment_rows(list(first.values()), terms, stops, pol, aff):
        words[w[0]].append(w)
    per_tag = collections.defaultdict(lambda: [0, 0, 0, 0, 0.0, 0])
    for pid, r in first.items():
        tags = {brute.fold(h["text"]).lower() for h in ((r["entities"] or {}).get("hashtags") or [])
                if h and h["text"] is not None}
        for tag in tags - {""}:
            acc = per_tag[tag]
            acc[0] += 1
            for w in words[pid]:
                acc[1] += 1
                acc[2] += w[2] or 0
                acc[3] += w[3] or 0
                if w[4] is not None:
                    acc[4] += w[4]
                    acc[5] += 1
    got = {r.tag: r for r in analytics.hashtag_sentiment(spark, path).collect()}
    assert set(got) == set(per_tag)
    for tag, (posts, n, neg, pos, vsum, vn) in per_tag.items():
        g = got[tag]
        assert (g.posts, g.words, g.negative, g.positive) == (posts, n, neg, pos)
        assert (g.valence is None) == (vn == 0)
        if vn:
            assert abs(g.valence - vsum / vn) < 1e-9
