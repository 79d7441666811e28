"""Quality, language and URL models, tried on rows that they didn't learn from. All texts are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from trisketch.llm.batches import sampled
from trisketch.llm.boosting import fit
from trisketch.llm.language import fit_languages
from trisketch.llm.quality import fit_quality, quality_score
from trisketch.llm.url_filter import fit_url_filter, host, matching_rule, path, url_score, with_suffix_statistics

WORDS = {"aa": "the and that with this from have which were their".split(), "bb": "der und die ist nicht werden auch einen über für".split()}


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(1).random((4000, 3))
    labels = (rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.3)
    model = fit(rows[:3000], labels[:3000])
    assert ((model.predict(rows[3000:]) >= 0.5) == labels[3000:]).mean() > 0.97
    assert fit(np.zeros((0, 0)), np.zeros(0)).predict(np.zeros((2, 3))).tolist() == [0.5, 0.5]


def test_quality_on_held_out_documents(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(600):
        words = rnd.choices(WORDS["aa"], k=rnd.randrange(20, 80))
        rows.append((i, " ".join(words) + "." if i % 2 else "!! ".join(words).upper(), i % 2))
    rows += [(900, None, 1), (901, "", None), (None, "x", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(table, table.where(F.col("doc_id") < 400).select("doc_id", "quality"))
    got = table.select("doc_id", "quality", quality_score(model, F.col("text")).alias("score")).collect()
    assert all(0 <= r["score"] <= 1 for r in got)
    assert all((r["score"] >= 0.5) == r["quality"] for r in got if r["doc_id"] in range(400, 600))


def test_language_on_held_out_documents(spark):
    rnd = random.Random(3)
    rows = [(i, " ".join(rnd.choices(WORDS[lang], k=12)), lang) for i in range(200) for lang in WORDS]
    rows += [(900, None, "aa"), (901, "12 !?", None), (902, "THE and!", None), (903, "та", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where(F.col("doc_id") < 100))
    got = {(r["doc_id"], r["lang"]): r["f"] for r in docs.select("doc_id", "lang", model.column(F.col("text")).alias("f")).collect()}
    assert all(f["lang"] == lang for (i, lang), f in got.items() if i < 200)
    assert [got[i, lang]["lang"] for i, lang in ((900, "aa"), (901, None), (902, None))] == ["und", "und", "aa"]
    assert got[903, None]["lang"] in WORDS and got[903, None]["score"] < 0.1
    assert fit_languages(docs.limit(0)).identify("text") == ("und", 0.0)


def test_url_parts_and_rules(spark):
    rules = {"net/": "", "example.net/en/": "", "org/fr/": ""}
    urls = ["http://A.Example.NET/en/x?q#f", "https://net/", "x://net", "http://badexample.net/en/", "http://a.org/fr", "no", None, "a://b.org?x/fr/"]
    table = spark.createDataFrame([(u,) for u in urls], "url string").select(host(F.col("url")).alias("h"), path(F.col("url")).alias("p"))
    got = [tuple(r) for r in table.select("h", "p", matching_rule(F.col("h"), F.col("p"), rules)).collect()]
    assert got == [
        ("a.example.net", "/en/x", "example.net/en/"), ("net", "/", "net/"), ("net", "", None), ("badexample.net", "/en/", "net/"),
        ("a.org", "/fr", None), ("", "", None), ("", "", None), ("b.org", "", None)]


def test_url_filter_on_held_out_urls(spark):
    rows = [(f"http://s{i}.{'bad' if i % 2 else 'good'}.test/{i}", i % 2 if i < 600 else None) for i in range(800)] + [(None, None)]
    table = with_suffix_statistics(spark.createDataFrame(rows, "url string, blocked int"))
    got = table.select("url", url_score(fit_url_filter(table), F.col("url"), F.col("suffix")).alias("score")).collect()
    assert len(got) == len(rows) and all((r["score"] >= 0.5) == ("bad" in r["url"]) for r in got if r["url"])
    none = with_suffix_statistics(table.limit(0))
    assert none.select(url_score(fit_url_filter(none), F.col("url"), F.col("suffix"))).count() == 0


def test_url_filter_on_held_out_suffixes(spark):
    rnd, rows = random.Random(4), []
    for i in range(3000):
        site, spam = rnd.randrange(60), rnd.random() < 0.5  # every site has both kinds
        words = "-".join(rnd.choices("news sport travel music garden".split(), k=rnd.randrange(1, 5)))
        path = f"{rnd.getrandbits(40)}?id={rnd.getrandbits(30)}&ref={rnd.randrange(99)}" if spam else f"{words}/{rnd.randrange(2030)}"
        rows.append((f"https://www.site{site}.test/{path}", int(spam), site < 40))
    table = with_suffix_statistics(spark.createDataFrame(rows, "url string, truth int, known boolean"))
    model = fit_url_filter(table.select("url", "suffix", F.when(F.col("known"), F.col("truth")).alias("blocked")), 1000)
    got = table.where("not known").select("truth", url_score(model, F.col("url"), F.col("suffix")).alias("score")).collect()
    assert sum((r["score"] >= 0.5) == r["truth"] for r in got) >= 0.97 * len(got)


def test_samples_are_chosen_before_they_are_collected(spark):
    rows = spark.range(0, 400_000, numPartitions=200).withColumn("x", F.lit(1))
    some = sampled(rows, 1000, "id")
    assert 850 < some.count() < 1150 and some.intersect(sampled(rows.repartition(3), 1000, "id")).count() == some.count()
    assert sampled(rows.where("id < 50").union(rows.where("id < 50")), 100, "id").count() == 50
