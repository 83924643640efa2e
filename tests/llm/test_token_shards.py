"""Token shards against encoding each text as a whole."""

import os

import numpy as np
from pyarrow import fs

from martforge.llm import token_shards
from martforge.llm.token_shards import ShardFile, from_planes, read_token_shards, to_planes, write_token_shards

#: Made-up texts: plain, empty, null, white space of several kinds, a marker of the tokenizer, combining letters, a long word.
TEXTS = ["It's a plain text, isn't it?", "", None, " \t\x0b\n ", "a b c\x85d", "end<|endoftext|>of <|endoftext|>", "é ́e ΑΣ ΑΣ Σ", "x" * 5000, "1234 a1b2"]


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip_equals_encoding_whole_texts(spark, scratch):
    from tokenizers import Tokenizer

    rows = [(i * 7 % 60, TEXTS[i % len(TEXTS)], "x") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    write_token_shards(docs.repartition(7), scratch + "/shards", _tokenizer(), 2)
    got = {row["doc_id"]: (row["start"], list(np.frombuffer(row["ids"], "<u4"))) for row in read_token_shards(spark, scratch + "/shards").collect()}
    encoder, start = Tokenizer.from_file(_tokenizer()), 0
    assert len(got) == 60
    for doc_id, text, _ in sorted(rows):
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [2]
        assert got[doc_id] == (start, ids)
        start += len(ids)


def test_null_and_repeated_ids_and_no_rows(spark, scratch):
    docs = spark.createDataFrame([(None, "last"), (3, "b"), (3, "a"), (1, None)], "doc_id long, text string")
    for turn in range(2):
        write_token_shards(docs, f"{scratch}/{turn}", _tokenizer(), 2)
    first, second = ([tuple(row) for row in read_token_shards(spark, f"{scratch}/{turn}").orderBy("start").collect()] for turn in range(2))
    assert first == second
    assert [row[0] for row in first] == [1, 3, 3, None] and len(first[0][2]) == 4
    write_token_shards(docs.where("doc_id = 0"), scratch + "/none", _tokenizer(), 2)
    assert read_token_shards(spark, scratch + "/none").count() == 0


def test_a_range_of_ids_reads_only_its_chunks(spark, scratch, monkeypatch):
    docs = spark.createDataFrame([(i, f"{i} words " * 9000) for i in range(12)], "doc_id long, text string").coalesce(1)
    write_token_shards(docs, scratch + "/shards", _tokenizer(), 2)
    whole = np.concatenate([np.frombuffer(row["ids"], "<u4") for row in read_token_shards(spark, scratch + "/shards").orderBy("start").collect()])
    parts = token_shards.ShardReader(scratch + "/shards").partitions()
    read = []
    chunk = ShardFile.chunk
    monkeypatch.setattr(ShardFile, "chunk", lambda self, number: read.append(number) or chunk(self, number))
    found = []
    for part in parts:
        with fs.LocalFileSystem().open_input_file(f"{scratch}/shards/{part.name}") as file:
            shard = ShardFile(file)
            found.append(shard.ids(0, shard.n_ids))
            if shard.n_ids > 2 * token_shards.CHUNK_IDS:
                read.clear()
                assert (shard.ids(token_shards.CHUNK_IDS + 5, token_shards.CHUNK_IDS + 9) == found[-1][token_shards.CHUNK_IDS + 5 :][:4]).all()
                assert read == [1]
    assert (np.concatenate(found) == whole).all()


def test_planes_hold_all_32_bits():
    ids = np.array([0, 1, 255, 256, 65_535, 65_536, 2**32 - 1], np.uint32)
    assert (from_planes(to_planes(ids)) == ids).all()
