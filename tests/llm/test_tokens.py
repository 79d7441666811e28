import os
import random
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trisketch.llm import token_files
from trisketch.llm.bpe import WordEncoder
from trisketch.llm.token_files import count_tokens


def test_encoder_matches_the_tokenizers_library(spark, tokenizers):
    file = os.path.join(tokenizers, "word_bpe_49k.json")
    own, library, rnd = WordEncoder(file), Tokenizer.from_file(file), random.Random(7)
    texts = ["", " ", "Don't STOP<|endoftext|>now", "ΑΣ É é 日本 😀 \x00a\x1cb", "ab" * 3000]
    # The library orders combining marks by older Unicode tables, so only long-known characters can be compared.
    known = [chr(c) for c in range(1, 0x3100) if unicodedata.ucd_3_2_0.category(chr(c)) != "Cn"]
    texts += ["".join(rnd.choices(known + [" ", "A"] * 2000, k=30)) for _ in range(500)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "i int, t string")
    got = {r["i"]: r["c"] for r in rows.select("i", own.round_trip(F.col("t")).alias("c")).collect()}
    for i, text in enumerate([*texts, ""]):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(got[i]["tokens"], "<u4").tolist() == ids
        assert got[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_documents_are_counted_across_blocks(spark, scratch):
    # Separator 9 after each document; one document spans several blocks, the last one has no separator.
    files = {"a": [3, 0, 3 * token_files.BLOCK_BYTES // 2, 1], "b": [0, 0], "c": []}
    for name, lengths in files.items():
        data = np.concatenate([np.append(np.ones(n), 9) for n in lengths] or [np.zeros(0)]).astype("<u2")
        (data[:-1] if name == "a" else data).tofile(f"{scratch}/{name}")
    listed = token_files.token_files(spark, scratch)
    got = {(r["path"][-1], r["document"]): r["n_tokens"] for r in count_tokens(listed, 9).collect()}
    assert got == {(name, i): n for name, lengths in files.items() for i, n in enumerate(lengths)}
    with pytest.raises(Exception, match="whole number"):
        count_tokens(listed.withColumn("length", F.lit(3).cast("long")), 9).count()
