import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from recurra.llm import source_mix, token_files
from tests.llm.corpus import SCHEMA, made_up_documents


def test_raked_weights_meet_every_target(spark):
    cells = [(s, l, t, float(10 + 7 * i * i % 90 + 400 * (s == "a"))) for i, (s, l, t) in enumerate(
        (s, l, t) for s in "abc" for l in ("en", "de") for t in "xyz")]
    rows = source_mix.rake(spark.createDataFrame(cells, "_source string, _lang string, _topic string, tokens double"), 0.5).toPandas()
    rows["mass"] = rows.tokens * rows.weight / rows.tokens.sum()
    for column in ("_source", "_lang"):
        share = rows.groupby(column).tokens.sum() ** 0.5
        assert np.allclose(rows.groupby(column).mass.sum(), share / share.sum(), atol=1e-3)
    weighted = source_mix.with_probability(spark.createDataFrame(rows), 0.7).toPandas()
    assert weighted.probability.max() <= 1
    assert (weighted.tokens * weighted.probability).sum() == pytest.approx(0.7 * weighted.tokens.sum())


def test_raking_ends_when_targets_contradict(spark):
    """A source that alone writes a language can't have both its own share and the language's."""
    cells = [("a", "en", "x", 500.0), ("b", "en", "x", 300.0), ("b", "en", "y", 100.0), ("c", "de", "x", 40.0), ("c", "de", "z", 60.0)]
    rows = source_mix.rake(spark.createDataFrame(cells, "_source string, _lang string, _topic string, tokens double"), 0.5)
    found = rows.toPandas()
    mass = (found.tokens * found.weight).groupby(found._source).sum() / 1000
    share = np.sqrt([500, 400, 100])
    assert np.allclose(mass.sort_index(), share / share.sum(), atol=1e-3)
    shares = {r["_lang"]: (r["target"], r["reached"]) for r in source_mix.language_shares(rows, 0.5).collect()}
    assert shares["de"] == pytest.approx((10 / 40, 10 / share.sum()), abs=1e-3)  # the gap is stated


def test_sample_keeps_rows_whole_and_repeats(spark):
    docs, texts = made_up_documents(spark)
    one, two = (source_mix.sample_mix(docs) for _ in range(2))
    assert one.columns == docs.columns
    assert sorted(r[0] for r in one.collect()) == sorted(r[0] for r in two.collect())
    assert source_mix.weigh(docs).count() == len(texts)
    assert source_mix.sample_mix(spark.createDataFrame([], SCHEMA)).count() == 0


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    docs, texts = made_up_documents(spark)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    odd = {9001: "a   b\n  c \n\n d  e\t f ", 9002: "it's we'll 12 34 -- ...\n", 9003: " lead", 9004: "x 　 y 🙂",
           9005: "see <|endoftext|> here", 9006: "<|endoftext|>", 9007: "a<|endoftext|><|endoftext|>b c"}  # made up for the test
    docs = docs.unionByName(spark.createDataFrame(list(odd.items()), "doc_id long, text string"), allowMissingColumns=True)
    rows = sorted(token_files.write_and_digest(docs).collect())
    start = 0
    assert [r["doc_id"] for r in rows] == sorted([*texts, *odd])
    for r in rows:
        text = (texts | odd)[r["doc_id"]] or ""
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [0], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.write_and_digest(docs.where(F.lit(False))).count() == 0
