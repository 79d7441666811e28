"""Stages of the corpus pipeline. All texts are made up."""

import random

import numpy as np

from corpus_pipeline import STAGES, drop_boilerplate, keep_known_languages, keep_one_of_similar, mix, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_scripts_with_many_characters_are_kept(spark):
    rnd = random.Random(5)
    words = ["".join(chr(0x4E00 + rnd.randrange(3000)) for _ in range(3)) for _ in range(6000)]
    weights = [1 / (i + 200) for i in range(len(words))]
    texts = [("".join(rnd.choices(words, weights, k=150)), "zh" if i % 10 else None) for i in range(300)]
    texts += [(" ".join(rnd.choices("the and that with this from have which".split(), k=50)), "en") for _ in range(50)]
    texts += [("".join(chr(0x0430 + rnd.randrange(32)) for _ in range(200)), lang) for lang in (None, "en")]
    docs = spark.createDataFrame([(i, text, lang, "s", len(text)) for i, (text, lang) in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r["lang"] for r in keep_known_languages(spark, docs, "").collect()}
    assert {i for i in range(300) if got.get(i) == "zh"} == set(range(300))
    assert set(range(300, 350)) <= set(got) and 350 not in got


def test_one_row_of_each_similar_group_is_kept(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(300)) for name in "abcd")
    rows = [(7, a), (3, a), (3, a), (None, a), (None, b), (None, b), (5, c), (5, c), (5, d)]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in rows], SCHEMA)
    got = [(r["doc_id"], r["text"]) for r in keep_one_of_similar(spark, docs, "").collect()]
    assert len(got) == 4 and set(got) == {(3, a), (None, b), (5, c), (5, d)}


def _prose(rnd, words=60):
    return " ".join(rnd.choices("the river and that old house with this garden from which they have seen most".split(), k=words))


def test_shared_lines_go_and_lengths_follow(spark):
    rows = [(i, f"own text {i}\nsubscribe now", "en", f"site{i}", 0) for i in range(12)] + [(50, "subscribe now", "en", "site0", 0), (51, None, "en", "s", 0)]
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in drop_boilerplate(spark, spark.createDataFrame(rows, SCHEMA), "").collect()}
    assert got == {0: ("own text 0\nsubscribe now", 24), **{i: (f"own text {i}", len(f"own text {i}")) for i in range(1, 12)}}


def test_columns_named_like_helpers_pass_every_stage(spark):
    rnd = random.Random(3)
    names = ["_found", "_row", "_mix_key", "_mix_copy", "copy", "lines", "kept"]
    rows = [(i, _prose(rnd), "en", "s", 9, *range(len(names))) for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA + "".join(f", {n} int" for n in names))
    for stage in (keep_known_languages, drop_boilerplate, keep_one_of_similar, mix):
        docs = stage(spark, docs, "")
        assert docs.columns[5:] == names
    assert {tuple(r)[5:] for r in docs.collect()} == {tuple(range(len(names)))}


def test_all_stages_from_documents_to_tokens(spark, tokenizers, tmp_path):
    rnd = random.Random(4)
    texts = {i: _prose(rnd) for i in range(80)} | {100: None, 101: "", 102: "12 34"}
    rows = [(i, text, "en" if i % 3 else None, "s", 0) for i, text in texts.items()] + [(200 + i, texts[7], "en", "s", 0) for i in range(40)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = run(spark, str(tmp_path)).collect()
    assert len(STAGES) == 5 and 30 < len(got) < 130 and {r["doc_id"] for r in got} <= set(range(80))
    for r in got:
        assert r["n_tokens"] == len(np.frombuffer(r["tokens"], dtype="<u4")) > 0 and r["lang"] == "en"
        assert r["decoded"].replace(" ", "").replace("</w>", "") == texts[r["doc_id"]].replace(" ", "")
