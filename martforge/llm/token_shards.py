"""Token ids of a corpus in files of compressed byte planes, as a Spark data source.

A shard file holds the ids of consecutive documents as one stream, cut into
chunks of equal length. Of the ids in a chunk, all lowest bytes come first,
then all second bytes, and so on: each such plane holds like bytes and is
compressed by itself. An index of the chunks lets a reader fetch any range of
ids without the rest::

    planes of chunk 0, planes of chunk 1, ...    zstandard frames
    documents                                    Arrow stream: doc_id, n_tokens
    index                                        where each plane ends, int64
    trailer                                      TRAILER: end of the documents, chunks, ids, MAGIC

``shards.json`` beside the shards names them in order, with the ids before each.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from martforge.llm.text import split_words, text_slices

#: Ids in a chunk, and bytes in an id.
CHUNK_IDS, PLANES = 1 << 16, 4
TRAILER, MAGIC = struct.Struct("<qqq8s"), b"IDPLANES"
#: Bytes of text whose distinct words are encoded together, and ids that a reader hands on together.
ENCODED_BYTES, READ_IDS = 4 << 20, 1 << 18
#: Letters that are one character each in any normal form, and a word as a run of these and what follows: nothing,
#: or a sign that no letter combines with.
LETTERS = [chr(x) for x in range(0x41, 0x100) if chr(x).isalpha() and chr(x) not in "ªµº"]
LETTERS_AND_REST = rf"(?s)^(?P<letters>[{''.join(LETTERS)}]*)(?P<rest>(?:[\x00-@\[-`{{-\x7F].*)?)$"


def encoded_terms(terms: pa.Array, tokens: Callable[[str], list[int]]) -> tuple[np.ndarray, pa.ListArray]:
    """For each of ``terms``, its place in the list of token ids of the distinct ones, and that list."""
    coded = terms.dictionary_encode()
    found = [tokens(term) for term in coded.dictionary.to_pylist()]
    offsets = np.r_[0, np.cumsum([len(ids) for ids in found], dtype=np.int64)].astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.fromiter(chain.from_iterable(found), np.uint32, int(offsets[-1]))))
    return coded.indices.to_numpy(zero_copy_only=False), lists


def encoded_texts(docs: DataFrame, tokenizer: bytes, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` for each row of ``docs``, in the rows' order: little-endian 32-bit token ids with ``end_id`` last.

    ``tokenizer`` is the JSON of a tokenizer that ignores case and drops white
    space, and whose tokens join letters with letters only. The run of letters
    that starts a word, and the rest of the word, are then encoded by
    themselves, each distinct one once.
    """

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_buffer(tokenizer)
        merge = encoder.model.tokenize
        spelt = str.maketrans({x: encoder.pre_tokenizer.pre_tokenize_str(encoder.normalizer.normalize_str(x))[0][0] for x in LETTERS})
        for batch in text_slices(batches, most=ENCODED_BYTES):
            words, rows = split_words(batch.column("text"))
            coded = words.dictionary_encode()
            cut = pc.extract_regex(coded.dictionary, LETTERS_AND_REST)
            heads = pc.ascii_lower(pc.fill_null(pc.struct_field(cut, "letters"), ""))
            rests = pc.if_else(pc.is_valid(cut), pc.struct_field(cut, "rest"), coded.dictionary)
            head, head_ids = encoded_terms(heads, lambda term: [token.id for token in merge(term.translate(spelt))])
            rest, rest_ids = encoded_terms(rests, lambda term: encoder.encode(term, add_special_tokens=False).ids)
            known = pa.concat_arrays([head_ids, rest_ids, pa.array([[end_id]], head_ids.type)])
            # Two parts for each word, and the end id after each text's last word.
            word, ends = coded.indices.to_numpy(zero_copy_only=False), np.searchsorted(rows, np.arange(batch.num_rows), side="right")
            parts = np.insert(np.stack([head[word], rest[word] + len(head_ids)], axis=1).ravel(), 2 * ends, len(known) - 1)
            found = known.take(pa.array(parts))
            places = np.r_[0, np.cumsum(pc.list_value_length(found).to_numpy(zero_copy_only=False), dtype=np.int64)]
            ids = found.flatten().to_numpy().astype("<u4")
            stops = places[2 * ends + np.arange(1, batch.num_rows + 1)]
            texts = [ids[a:b].tobytes() for a, b in zip(np.r_[0, stops[:-1]], stops)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The bytes of each place, lowest first, compressed."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, PLANES).T
    return [zstandard.ZstdCompressor().compress(plane.tobytes()) for plane in planes]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids of one chunk."""
    places = [np.frombuffer(zstandard.ZstdDecompressor().decompress(plane), np.uint8) for plane in planes]
    return np.stack(places, axis=1).copy().view("<u4").ravel()


class ShardFile:
    """An open shard: its documents, and any range of its ids."""

    def __init__(self, file: pa.NativeFile):
        self.file, size = file, file.size()
        documents, chunks, self.n_ids, magic = TRAILER.unpack(file.read_at(TRAILER.size, size - TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a shard of token ids")
        ends = np.frombuffer(file.read_at(8 * chunks * PLANES, documents), "<i8")
        self.ends = np.r_[0, ends]
        self.documents = pa.ipc.open_stream(file.read_at(documents - int(self.ends[-1]), int(self.ends[-1]))).read_all()

    def chunk(self, number: int) -> np.ndarray:
        ends = self.ends[number * PLANES : (number + 1) * PLANES + 1]
        stored = self.file.read_at(int(ends[-1] - ends[0]), int(ends[0]))
        return from_planes([stored[a:b] for a, b in zip(ends[:-1] - ends[0], ends[1:] - ends[0])])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; only the chunks that hold them are read."""
        if start >= stop:
            return np.zeros(0, np.uint32)
        first = start // CHUNK_IDS
        found = np.concatenate([self.chunk(i) for i in range(first, (stop - 1) // CHUNK_IDS + 1)])
        return found[start - first * CHUNK_IDS : stop - first * CHUNK_IDS]


@dataclass
class Shard(WriterCommitMessage):
    """One written shard."""

    part: int
    name: str
    n_ids: int


class ShardWriter(DataSourceArrowWriter):
    """Writes each partition as one shard. Shards of failed attempts are never named in ``shards.json``."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Shard:
        context = TaskContext.get()
        name = f"shard-{context.partitionId():06d}-{context.taskAttemptId()}.planes"
        files, folder = fs.FileSystem.from_uri(self.path)
        files.create_dir(folder, recursive=True)
        at, ends, n_ids, waiting, documents = 0, [], 0, np.zeros(0, np.uint32), []
        with files.open_output_stream(f"{folder}/{name}") as out:

            def store(ids: np.ndarray) -> None:
                nonlocal at
                for plane in to_planes(ids):
                    out.write(plane)
                    at += len(plane)
                    ends.append(at)

            for batch in iterator:
                ids = batch.column("ids")
                for text in ids:
                    waiting = np.concatenate([waiting, np.frombuffer(text.as_buffer(), "<u4")])
                    while len(waiting) >= CHUNK_IDS:
                        store(waiting[:CHUNK_IDS])
                        waiting = waiting[CHUNK_IDS:]
                lengths = pc.divide(pc.binary_length(ids).cast(pa.int64()), 4)
                n_ids += pc.sum(lengths).as_py() or 0
                documents.append(pa.RecordBatch.from_arrays([batch.column("doc_id"), lengths], ["doc_id", "n_tokens"]))
            if len(waiting):
                store(waiting)
            table = pa.Table.from_batches(documents) if documents else pa.table({"doc_id": pa.array([], pa.int64()), "n_tokens": pa.array([], pa.int64())})
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as stream:
                stream.write_table(table)
            stored = sink.getvalue()
            out.write(stored)
            out.write(np.array(ends, "<i8").tobytes())
            out.write(TRAILER.pack(at + stored.size, len(ends) // PLANES, n_ids, MAGIC))
        return Shard(context.partitionId(), name, n_ids)

    def commit(self, messages: list[Shard | None]) -> None:
        start, shards = 0, []
        for shard in sorted(filter(None, messages), key=lambda shard: shard.part):
            shards.append({"name": shard.name, "start": start, "ids": shard.n_ids})
            start += shard.n_ids
        files, folder = fs.FileSystem.from_uri(self.path)
        files.create_dir(folder, recursive=True)
        with files.open_output_stream(f"{folder}/shards.json") as out:
            out.write(json.dumps({"ids": start, "shards": shards}).encode())


@dataclass
class ShardPart(InputPartition):
    """One shard to read, and the ids before it."""

    name: str
    start: int


class ShardReader(DataSourceReader):
    """Reads each shard as one partition, a run of documents at a time."""

    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[ShardPart]:
        files, folder = fs.FileSystem.from_uri(self.path)
        with files.open_input_stream(f"{folder}/shards.json") as file:
            return [ShardPart(shard["name"], shard["start"]) for shard in json.loads(file.read())["shards"]]

    def read(self, partition: ShardPart) -> Iterator[pa.RecordBatch]:
        files, folder = fs.FileSystem.from_uri(self.path)
        with files.open_input_file(f"{folder}/{partition.name}") as file:
            shard = ShardFile(file)
            keys, lengths = shard.documents.column("doc_id").combine_chunks(), shard.documents.column("n_tokens").to_numpy()
            ends, first = np.cumsum(lengths), 0
            while first < len(lengths):
                before = int(ends[first] - lengths[first])
                last = max(first + 1, int(np.searchsorted(ends, before + READ_IDS, side="right")))
                ids = shard.ids(before, int(ends[last - 1]))
                starts = ends[first:last] - lengths[first:last]
                texts = [ids[a - before : b - before].tobytes() for a, b in zip(starts, ends[first:last])]
                columns = [keys[first:last], pa.array(starts + partition.start), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])
                first = last


class TokenShards(DataSource):
    """The format ``token_shards``: rows of ``doc_id``, ``start`` (ids of all documents before) and ``ids``."""

    @classmethod
    def name(cls) -> str:
        return "token_shards"

    def schema(self) -> str:
        return "doc_id long, start long, ids binary"

    def writer(self, schema: object, overwrite: bool) -> ShardWriter:
        return ShardWriter(self.options["path"])

    def reader(self, schema: object) -> ShardReader:
        return ShardReader(self.options["path"])


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write them to the new folder ``path`` in ascending order of ``doc_id``.

    Texts are sorted before they are encoded, so each is encoded once. A null
    or empty text is the end id alone. Null ids come last; rows that share an
    id stay together, in an order that reruns keep. An empty table gives
    shards without ids.
    """
    with open(tokenizer_file, "rb") as file:
        tokenizer = file.read()
    docs.sparkSession.dataSource.register(TokenShards)
    key = F.asc_nulls_last("doc_id")
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(key).sortWithinPartitions(key, F.xxhash64("text"))
    encoded_texts(ordered, tokenizer, end_id).write.format("token_shards").mode("append").save(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` (little-endian 32-bit) of the documents written to ``path``."""
    spark.dataSource.register(TokenShards)
    return spark.read.format("token_shards").load(path)
