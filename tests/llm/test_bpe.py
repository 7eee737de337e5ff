import os
import random
import tracemalloc

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm import bpe, jobs


def test_ids_and_texts_equal_the_tokenizers_library(make_docs, odd_docs, spark, small_dir):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rnd = random.Random(3)
    made = ["a" * 3000, "it's I'LL we'd  \t\x1c\x85y 　z", "<|endoftext|>x<|endoftext|>", "½ Ⅷ \U0001d7d9 한국어 \U0001f469‍\U0001f467"]
    made += ["".join(rnd.choice("abeiothns -=.\n0é一") for _ in range(90)) for _ in range(300)]
    definition = jobs.vocabulary()
    for docs in (make_docs(list(enumerate(made))), odd_docs, jobs.documents(spark, small_dir)):
        rows = bpe.decode_ids(bpe.encode_texts(docs.select("text"), definition), definition).collect()
        assert len(rows) == docs.count()
        want = [e.ids for e in library.encode_batch([r.text or "" for r in rows], add_special_tokens=False)]
        assert [r.ids for r in rows] == want
        assert all(r.decoded == (r.text or "") == library.decode(r.ids, skip_special_tokens=False) for r in rows)


def test_decoding_foreign_ids(spark):
    definition = jobs.vocabulary()
    ids = spark.createDataFrame([([255, 10**6],), (None,)], "ids array<int>")
    assert {r.decoded for r in bpe.decode_ids(ids, definition).collect()} <= {"�", "", "­"}


def test_words_outlive_a_full_memory():
    encoder = bpe.Encoder(bpe.Vocabulary(jobs.vocabulary()), keep_words=3)
    once = encoder.encode_texts(["one two three", "four five six"])
    assert [x.tolist() for x in encoder.encode_texts(["one two three", "four five six"])] == [x.tolist() for x in once]


def test_no_documents(no_docs):
    assert bpe.encode_texts(no_docs, jobs.vocabulary()).where(F.size("ids") > 0).count() == 0


def test_memory_grows_with_a_words_length_not_its_square():
    rnd = random.Random(8)
    word = "".join(rnd.choice("acgt") for _ in range(30_000))
    encoder = bpe.Encoder(bpe.Vocabulary(jobs.vocabulary()))
    tracemalloc.start()
    ids = encoder.encode_texts([word])[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert b"".join(encoder.v.bytes_of[i] for i in ids.tolist()).decode() == word
    assert peak < 100_000_000
