"""Input columns keep their names and values, whatever operators call their own."""

from pyspark.sql import functions as F

from tripmart.llm import lines, mixing, quality, simhash

CLASHING = ["_row", "_copies", "_copy", "_cleaned", "_cuts", "shard", "ids", "n_words", "size", "root", "c0"]


def test_clashing_names(spark):
    text = " ".join(f"word{i} and" for i in range(60)) + "."
    rows = spark.createDataFrame([(i, text if i < 2 else f"{text[i * 40:]} number{i} " * i, "a") for i in range(5)], "doc_id long, text string, source string")
    docs = rows.select(*[F.concat(F.lit(c), "doc_id").alias(c) for c in CLASHING], "*")
    for run in (simhash.keep_one_per_group, lines.remove_repeated_lines, mixing.mix, quality.filter_by_policy):
        out = run(docs)
        assert out.columns == docs.columns, run
        got = out.collect()
        assert got or run is quality.filter_by_policy
        assert all(r[c] == f"{c}{r.doc_id}" for r in got for c in CLASHING) and len({r.doc_id for r in got}) == len(got)
