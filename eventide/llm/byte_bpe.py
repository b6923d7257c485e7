"""Byte-level BPE encoding and decoding of documents of any length.

Texts up to ``chunk_chars`` are encoded as they are. Longer ones are cut into
overlapping chunks that separate tasks split into pre-tokens. Two
neighbouring chunks are stitched at the first pre-token boundary that both
found in their overlap: from there on both splits agree, so a piece between
two stitches encodes exactly as it would inside the whole text. Decoding
concatenates the raw bytes of the ids.

Ids travel as packed little-endian unsigned 32-bit integers, the usual file
format of token streams: ``numpy.frombuffer(ids, "<u4")`` reads them.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import ship_package
from eventide.sources.tables import read_table

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 1 << 10


@functools.lru_cache(maxsize=2)
def _encoding(ranks_file: bytes, pattern: str) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


@functools.lru_cache(maxsize=2)
def _token_bytes(ranks_file: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all tokens in id order, and where each id starts in them."""
    pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, ranks_file.splitlines()))
    tokens = [b""] * (pairs[-1][0] + 1)
    for rank, token in pairs:
        tokens[rank] = token
    return np.frombuffer(b"".join(tokens), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in tokens])))


def _read_ranks(spark: SparkSession, path: str):
    """The rank file (under 1 MB) as a broadcast, so that executors need no copy of their own."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def _encode_column(df: DataFrame, text: str, ranks, pattern: str) -> DataFrame:
    """Replace the column ``text`` by ``ids``."""
    others = [c for c in df.columns if c != text]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value, pattern)
        for batch in batches:
            ids = [encoding.encode_to_numpy(t.as_py() or "", disallowed_special=()).astype("<u4").tobytes()
                   for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in others] + [pa.array(ids, pa.binary())],
                                             names=[*others, "ids"])

    schema = df.select(*others, F.lit(b"").alias("ids")).schema
    return df.mapInArrow(encode_batches, schema)


def _chunks(long_texts: DataFrame, pattern: str, chunk_chars: int, overlap: int) -> DataFrame:
    """Cut texts into overlapping chunks and find the pre-token boundaries inside the overlaps.

    ``head`` holds the boundaries in a chunk's first ``overlap`` characters,
    ``tail`` those in its last, counted from where the next chunk starts.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = batch.column("text")[i].as_py()
                parts = range(-(-len(text) // chunk_chars))
                whole = batch.slice(i, 1).select(["key", "print"])
                for k in parts:
                    chunk = text[k * chunk_chars : (k + 1) * chunk_chars + overlap]
                    yield pa.RecordBatch.from_arrays(
                        [*whole.columns, pa.array([k], pa.int32()), pa.array([chunk])], names=["key", "print", "part", "text"]
                    )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = regex.compile(pattern)
        for batch in batches:
            heads, tails = [], []
            for chunk in batch.column("text"):
                bounds = np.fromiter((m.start() for m in tokens.finditer(chunk.as_py())), np.int32)
                heads.append(bounds[bounds < overlap])
                tails.append(bounds[bounds >= chunk_chars] - chunk_chars)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(heads, pa.list_(pa.int32())), pa.array(tails, pa.list_(pa.int32()))],
                names=[*batch.schema.names, "head", "tail"],
            )

    chunk_schema = long_texts.select("key", "print", F.lit(0).alias("part"), "text").schema
    chunks = long_texts.mapInArrow(cut, chunk_schema).repartition("key", "print", "part")
    ints = F.array().cast("array<int>")
    return chunks.mapInArrow(split, chunks.select("*", ints.alias("head"), ints.alias("tail")).schema)


def _pieces(chunks: DataFrame, chunk_chars: int) -> DataFrame:
    """Stitch the chunks of each text into pieces that start and end at true pre-token boundaries.

    Where two chunks share no boundary in their overlap (one run of letters
    longer than it), the rest of that text stays one piece, which is exact.
    Copies of a row give copies of its chunks; ``copies`` counts them.
    """
    once = chunks.groupBy("key", "print", "part").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in ("text", "head", "tail")]
    )
    order = Window.partitionBy("key", "print").orderBy("part")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    cut = once.withColumn("next", F.lead("head").over(order)).withColumn(
        "cut", F.array_min(F.array_intersect("tail", "next"))
    )
    # The last chunk has no successor and ends where the text ends.
    lost = F.coalesce(F.max(F.col("cut").isNull()).over(before), F.lit(False))
    cut = cut.withColumn("lost", lost).withColumn("cut", F.when(~F.col("lost"), F.col("cut")))
    cut = cut.withColumn("start", F.coalesce(F.lag("cut").over(order), F.lit(0)))
    cut = cut.withColumn("piece", F.coalesce(F.count("cut").over(before), F.lit(0)))
    end = F.when(F.col("next").isNull(), F.length("text")).otherwise(chunk_chars + F.coalesce("cut", F.lit(0)))
    part = F.substring("text", F.col("start") + 1, end - F.col("start"))
    return (
        cut.select("key", "print", "copies", "piece", "part", part.alias("text"))
        .groupBy("key", "print", "copies", "piece")
        .agg(F.expr("listagg(text) WITHIN GROUP (ORDER BY part)").alias("text"))
    )


def encode(df: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text", pattern: str = SPLIT_PATTERN,
           chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Encode every text: one row ``(key, ids)`` per row of ``df``.

    A null text counts as empty and gives no ids. Repeated rows stay
    repeated; null keys are kept; other columns take no part. An empty table
    gives an empty result. Special tokens are ordinary text.
    """
    if overlap_chars > chunk_chars:
        raise ValueError("the overlap must not be longer than a chunk")
    spark = df.sparkSession
    ship_package(spark)
    ranks = _read_ranks(spark, ranks_path)
    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    is_long = F.length("text") > chunk_chars
    short = _encode_column(rows.where(~is_long), "text", ranks, pattern)
    long_texts = rows.where(is_long).select("key", F.xxhash64("text").alias("print"), "text")
    pieces = _pieces(_chunks(long_texts, pattern, chunk_chars, overlap_chars), chunk_chars)
    joined = (
        _encode_column(pieces, "text", ranks, pattern)
        .groupBy("key", "print", "copies")
        .agg(F.expr("listagg(ids) WITHIN GROUP (ORDER BY piece)").alias("ids"))
        .select("key", F.explode(F.array_repeat("ids", F.col("copies").cast("int"))).alias("ids"))
    )
    return short.unionByName(joined).withColumnRenamed("key", key)


def decode(df: DataFrame, ranks_path: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``: the raw bytes that the packed ids of each row stand for; null ids give no bytes."""
    spark = df.sparkSession
    ship_package(spark)
    ranks = _read_ranks(spark, ranks_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, first = _token_bytes(ranks.value)
        for batch in batches:
            texts = []
            for packed in batch.column(ids):
                tokens = np.frombuffer(packed.as_py() or b"", "<u4")
                lengths = first[tokens + 1] - first[tokens]
                ends = np.cumsum(lengths)
                texts.append(data[np.repeat(first[tokens] - ends + lengths, lengths) + np.arange(lengths.sum())].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, out])

    return df.mapInArrow(decode_batches, df.select("*", F.lit(b"").alias(out)).schema)


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again and return counts and SHA-256 digests of both.

    ``tokenizer_dir`` holds the rank file and defaults to the environment
    variable TOKENIZER_DIR.
    """
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = encode(read_table(spark, folder, "documents"), ranks_path)
    return decode(encoded, ranks_path).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
