"""Reports on words, clients, spread and accounts against plain Python over the odd tables."""

from __future__ import annotations

import json
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from sabia.operators import reach, vocabulary
from sabia.plans import insight, maintenance, publishing, sentiment
from sabia.plans.feed import control_notices, parse_statuses, raw_sentiment_backfill
from sabia.sources.tables import read_polarity_lexicon, read_table
from sabia.streaming import consumer


@pytest.fixture(scope="module")
def words(spark, odd_dir):
    return sentiment.sentiment_backfill(spark, odd_dir).collect()


@pytest.fixture(scope="module")
def polarity(spark, odd_dir):
    return read_polarity_lexicon(spark, odd_dir).collect()


def test_negation_context(spark, odd_dir, polarity):
    stops = {r.word.lower() for r in read_table(spark, odd_dir, "stopwords").collect()}
    negations = {r.word.lower() for r in read_table(spark, odd_dir, "negations").collect()} & stops
    affect = {r.palavra for r in read_table(spark, odd_dir, "affect_lexicon").collect()}
    flags = defaultdict(lambda: [0, 0])
    for r in polarity:
        flags[r.palavra][0] += r.negativo or 0
        flags[r.palavra][1] += r.positivo or 0
    terms = brute.watch_terms([(r.line_no, r.line) for r in read_table(spark, odd_dir, "watchlist").collect()])
    seen, negated = Counter(), Counter()
    for r in read_table(spark, odd_dir, "statuses").collect():
        if r.text and r.user and r.user.lang == "pt" and brute.tracked(r.text, terms):
            tokens = brute.tokens(brute.clean(r.text))
            for before, word in zip([None, *tokens], tokens):
                if word not in stops and (word in flags or word in affect):
                    seen[word] += 1
                    negated[word] += before in negations
    got = {r.palavra: (r.occurrences, r.negated, r.negated_negative, r.negated_positive)
           for r in insight.negation_context(spark, odd_dir).collect()}
    assert got == {w: (n, negated[w], *[negated[w] * f for f in flags[w]]) for w, n in seen.items()}


def test_negations_stand_right_before_the_word(spark):
    # made-up posts
    user = "struct('u' AS screen_name, 'pt' AS lang) AS user"
    posts = spark.sql(f"""SELECT 1L AS id, 'não gosto, nunca de gosto nao' AS text, {user},
        'x' AS created_at, CAST(NULL AS struct<coordinates: array<double>>) AS geo""")
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    [row] = vocabulary.negation_context(
        posts, table([(1, "NAO"), (2, "nunca"), (3, "jamais")], "line_no int, word string"),
        table([("nao",), ("nunca",)], "word string"),
        table([("gosto", 0, 1), ("gosto", None, 1)], "palavra string, negativo int, positivo int"),
        table([("gosto", 5.0, 5.0)], "palavra string, valencia_media double, alerta_media double")).collect()
    # "de" is too short for a token, so it does not part "nunca" from its word.
    assert tuple(row) == ("gosto", 2, 2, 1.0, 0, 4)


def test_clients(spark, odd_dir, words):
    posts = defaultdict(set)
    for r in read_table(spark, odd_dir, "statuses").collect():
        name = r.source
        if ">" in name and "<" in name.split(">", 1)[1]:
            name = name.split(">", 1)[1].split("<", 1)[0]
        posts[r.id].add((name, r.user.id if r.user else None))
    want = defaultdict(lambda: [set(), set(), set(), 0, 0, 0])
    for r in words:
        [(client, author)] = posts[r.id]
        row = want[client]
        row[0].add(r.id)
        row[1] |= {author} - {None}
        row[2].add(r.descricao)
        row[3] += 1
        row[4] += r.negativo or 0
        row[5] += r.positivo or 0
    got = {r.client: (r.posts, r.authors, r.texts, r.words, r.negative, r.positive)
           for r in insight.sentiment_by_source_client(spark, odd_dir).collect()}
    assert got == {c: (*map(len, row[:3]), *row[3:]) for c, row in want.items()}
    names = spark.createDataFrame([("<a href='x'> My App </a>",), ("plain",), ("a>b",), ("<b></b>",), (">\n<",)],
                                  "source string")
    assert [r[0] for r in names.select(vocabulary.client_name(F.col("source"))).collect()] \
        == [" My App ", "plain", "a>b", "", "\n"]


def post_scores(words) -> dict[int, int]:
    total = Counter()
    for r in words:
        total[r.id] += (r.positivo or 0) - (r.negativo or 0)
    return total


def test_expanded_lexicon(spark, odd_dir, scratch, words, polarity):
    total, known = post_scores(words), {r.palavra for r in polarity}
    up, down = (sum(sign * p > 0 for p in total.values()) for sign in (1, -1))
    posts = defaultdict(set)
    for r in words:
        if r.palavra not in known:
            posts[r.palavra].add(r.id)
    want = {}
    for word, ids in posts.items():
        liked, disliked = (sum(sign * total[i] > 0 for i in ids) for sign in (1, -1))
        more, less = (liked + 1) * (down + 2), (disliked + 1) * (up + 2)
        want[word] = (int(more < less), int(more > less), len(ids), liked, disliked)
    new = insight.run_lexicon_expansion(spark, odd_dir, f"{scratch}/lexicon").collect()
    assert {r.palavra: tuple(r)[1:6] for r in new} == want
    written = Counter(map(tuple, spark.read.parquet(f"{scratch}/lexicon").collect()))
    assert written == Counter(map(tuple, polarity)) + Counter((r.palavra, r.negativo, r.positivo) for r in new)


def test_learnt_polarity(spark, small_dir):
    rows = insight.learn_post_polarity(spark, small_dir).collect()
    words = sentiment.sentiment_backfill(spark, small_dir).collect()
    total, texts = post_scores(words), defaultdict(set)
    for r in words:
        texts[r.id].add(r.palavra)
    sign = lambda x: (x > 0) - (x < 0)
    assert {r.id: r.actual for r in rows} == {i: sign(p) for i, p in total.items()}
    classes = {s: [texts[i] for i, p in total.items() if sign(p) == s and i % 5] for s in (1, -1)}
    count = {s: Counter(w for text in some for w in text) for s, some in classes.items()}
    size = {s: len(some) for s, some in classes.items()}
    for r in rows:
        odds = math.log((size[1] + 1) / (size[-1] + 1)) + sum(
            math.log((count[1][w] + 1) / (size[1] + 2)) - math.log((count[-1][w] + 1) / (size[-1] + 2))
            for w in texts[r.id] if w in count[1] or w in count[-1])
        assert r.score == pytest.approx(1 / (1 + math.exp(-odds)), abs=1e-9)
        assert r.predicted == (1 if r.score >= 0.5 else -1) and r.held_out == (r.id % 5 == 0)


def test_learnt_polarity_is_right_on_held_out_posts(spark, data_root):
    rows = insight.learn_post_polarity(spark, f"{data_root}/sf0.01").where("actual <> 0").collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) - len(held) >= 400
    assert sum(r.predicted == r.actual for r in held) >= 0.6 * len(held)


def both_feeds(spark, folder) -> dict[int, object]:
    first = {}
    for name in ("statuses", "later_statuses"):
        for r in read_table(spark, folder, name).collect():
            if r.id not in first or r.received_at < first[r.id].received_at:
                first[r.id] = r
    return first


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_author_lang_drift(spark, data_root, folder):
    posts = defaultdict(list)
    for r in both_feeds(spark, f"{data_root}/{folder}").values():
        if r.user and r.user.id is not None:
            posts[r.user.id].append((r.id, r.user.lang))
    want = {}
    for user, some in posts.items():
        some.sort()
        changes = [b[0] for a, b in zip(some, some[1:]) if a[1] != b[1]]
        if changes:
            kept = sum(lang == "pt" for _, lang in some)
            want[user] = (len(some), len(changes), some[0][1], some[-1][1], kept, len(some) - kept, changes[-1])
    got = insight.author_lang_drift(spark, f"{data_root}/{folder}").collect()
    assert {r.user_id: tuple(r)[1:] for r in got} == want and want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_repost_cascades(spark, data_root, folder):
    known = set(both_feeds(spark, f"{data_root}/{folder}"))
    shares = {}
    for r in read_table(spark, f"{data_root}/{folder}", "later_statuses").orderBy("received_at").collect():
        shares.setdefault(r.id, r)
    parent = {i: r.quoted_status_id if r.retweeted_status_id is None else r.retweeted_status_id
              for i, r in shares.items()}
    parent = {i: p for i, p in parent.items() if p is not None}
    want = defaultdict(lambda: [0, 0, set(), 0])
    for i in parent:
        at, steps = i, 0
        while at in parent and steps <= len(parent):
            at, steps = parent[at], steps + 1
        if steps <= len(parent):
            row = want[at]
            row[shares[i].retweeted_status_id is None] += 1
            row[2] |= {shares[i].user.id} - {None} if shares[i].user else set()
            row[3] = max(row[3], steps)
    got = {r.root_id: tuple(r)[1:] for r in insight.repost_cascades(spark, f"{data_root}/{folder}").collect()}
    assert got == {i: (i in known, a, b, len(users), depth) for i, (a, b, users, depth) in want.items()}


def test_words_maintenance(spark, odd_dir, scratch):
    notices = control_notices(spark, odd_dir).collect()
    gone = {r.status_id for r in notices if r.kind == "delete"} - {None}
    author = {r.seq: r.user.id if r.user else None for r in parse_statuses(spark, odd_dir).collect()}
    scrubs = [(r.user_id, r.up_to_status_id) for r in notices if r.kind == "scrub_geo" and r.user_id
              and r.up_to_status_id]
    want = Counter()
    for r in raw_sentiment_backfill(spark, odd_dir).drop("hour", "batch_ms").collect():
        row = r.asDict()
        if r.id not in gone:
            if any(user == author[r.seq] and upto >= r.id for user, upto in scrubs):
                row["latitude"] = row["longitude"] = 0.0
            want[tuple(row.values())] += 1
    assert Counter(map(tuple, maintenance.collected_words_maintenance(spark, odd_dir).collect())) == want
    spark.createDataFrame([tuple(row) for row in want.elements()], maintenance.WORDS).write.parquet(
        f"{scratch}/again")
    maintenance.run_words_maintenance(spark, odd_dir, f"{scratch}/again", f"{scratch}/out")
    again = spark.read.schema(maintenance.WORDS).parquet(f"{scratch}/out").collect()
    assert Counter(map(tuple, again)) == want


def test_published_records_come_back(spark, small_dir, scratch):
    echoed = {r.seq: r.json for r in publishing.echo_published_records(spark, small_dir).collect()}
    got = consumer.consume_published_avro(spark, small_dir)
    fields = [c for c in got.columns if c != "seq"]
    back = got.select("seq", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json"))
    assert {r.seq: json.loads(r.json) for r in back.collect()} \
        == {seq: json.loads(text) for seq, text in echoed.items()}


def test_broken_records_are_quarantined(spark, small_dir, scratch):
    whole = publishing.avro_publisher(spark, small_dir).select("value").first()["value"]
    draw = random.Random(3)
    broken = [bytes(whole[:k]) for k in range(0, len(whole), 7)] + [bytes(whole) + b"\0", b"\xff" * 12, None]
    broken += [bytes(draw.randrange(256) for _ in range(60)) for _ in range(50)]
    assert all(not value or consumer.read_record(value) is None for value in broken)
    for k in range(2):  # two runs, as after a restart
        rows = [(k * 1000 + i, "t", v) for i, v in enumerate([bytes(whole), *broken])]
        spark.createDataFrame(rows, consumer.MESSAGE).write.mode("append").parquet(f"{scratch}/topic")
        consumer.start_avro_consumer(spark, f"{scratch}/topic", f"{scratch}/out", f"{scratch}/state",
                                     {"availableNow": True}).awaitTermination()
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/out/records").collect()) == [0, 1000]
    bad = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert Counter(r.value and bytes(r.value) for r in bad) == Counter(broken * 2)


def test_cascades_of_nothing(spark):
    none = spark.createDataFrame([], "id long, user_id long, retweeted_status_id long, quoted_status_id long")
    assert reach.repost_cascades(none, none).count() == 0
