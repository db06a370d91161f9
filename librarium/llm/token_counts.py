"""Token counts of texts without shuffling a single pre-token.

Two tiers are looked up where the text is.  The first is a compact hash table of the
corpus' frequent pre-tokens and how many tokens each gives, broadcast once.  The
rest goes to a cache in each worker, and from there to the tokenizers library.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .pretokens import IdCache, PreTokenizer, read_tokenizer
from .tables import add_columns, column, documents, text_rows, with_columns
from .words import blocks, gathered

#: Slots of the broadcast table (9 bytes each), and how many pre-tokens fill it.
TABLE_BITS = 18
FREQUENT = 100_000
#: Pre-tokens that a task reports for each 32 MB of its text.
REPORTED = 20_000


def _frequent(source):
    """The most frequent pre-tokens of each stretch of text, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = PreTokenizer(source.value)
        for table in gathered(batches):
            found: dict[int, int] = {}
            pieces: dict[int, str] = {}
            for block in blocks(table.to_batches()):
                chars, starts, ends, _ = tokenizer.split(column(block, "text").fill_null("").to_pylist())
                keys, first, counts = np.unique(
                    tokenizer.hashes(chars, starts, ends), return_index=True, return_counts=True
                )
                often = counts > 1
                keys, first, counts = keys[often].tolist(), first[often], counts[often].tolist()
                for key, piece, count in zip(keys, tokenizer.pieces(chars, starts[first], ends[first]), counts):
                    found[key] = found.get(key, 0) + count
                    pieces[key] = piece
            top = sorted(found, key=found.get, reverse=True)[:REPORTED]
            yield pa.RecordBatch.from_pydict({"piece": [pieces[k] for k in top], "n": [found[k] for k in top]},
                schema=pa.schema([("piece", pa.string()), ("n", pa.int64())]))

    return run


def frequent_lengths(texts: DataFrame, source) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and token counts of the corpus' frequent pre-tokens, by slot."""
    counted = texts.select("text").mapInArrow(_frequent(source), "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    pieces = [r.piece for r in counted.orderBy(F.desc("n"), "piece").limit(FREQUENT).collect()]
    keys, sizes = np.zeros(1 << TABLE_BITS, np.uint64), np.zeros(1 << TABLE_BITS, np.uint8)
    tokenizer = PreTokenizer(source.value)
    # Rare first, so that the more frequent of two with the same slot stays.
    for piece, ids in zip(reversed(pieces), tokenizer.encode(pieces[::-1])):
        if len(ids) < 256:
            chars = np.frombuffer(piece.encode("utf-32-le"), np.uint32)
            key = tokenizer.hashes(chars, np.array([0]), np.array([len(chars)]))[0]
            slot = int(key) & (1 << TABLE_BITS) - 1
            keys[slot], sizes[slot] = key, len(ids)
    return keys, sizes


def _count(source, table, limit: int, schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = PreTokenizer(source.value)
        cache = IdCache(tokenizer)
        keys, lengths = table.value
        for block in blocks(batches):
            texts = column(block, "text").fill_null("").to_pylist()
            odd = {i: t for i, t in enumerate(texts) if tokenizer.irregular(t)}
            chars, starts, ends, first = tokenizer.split([("" if i in odd else t) for i, t in enumerate(texts)])
            hashes = tokenizer.hashes(chars, starts, ends)
            slots = (hashes & np.uint64(len(keys) - 1)).astype(np.int64)
            sizes = lengths[slots].astype(np.int64)
            rare = np.flatnonzero(keys[slots] != hashes)
            sizes[rare] = cache.lookup(chars, starts[rare], ends[rare], hashes[rare])[1]
            tokens = np.diff(np.concatenate([[0], np.cumsum(sizes)])[first])
            for i, ids in zip(odd, tokenizer.encode(list(odd.values()))):
                tokens[i] = len(ids)
            size = [len(t.encode()) if not t.isascii() else len(t) for t in texts]
            yield with_columns(block, {"n_bytes": size, "n_tokens": tokens, "over_limit": tokens > limit}, schema)

    return run


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` to every row.

    ``tokenizer`` is the path of a tokenizers JSON file, which the driver reads.
    Counts equal those of ``encode(text, add_special_tokens=False)``, special-token
    strings inside texts included.  Null texts count as empty, with no tokens.  Rows
    keep their other columns, but those with one of the new names are replaced.
    """
    context = docs.sparkSession.sparkContext
    source = context.broadcast(read_tokenizer(tokenizer))
    rows = text_rows(docs, text)
    table = context.broadcast(frequent_lengths(rows, source))
    return add_columns(
        rows, lambda schema: _count(source, table, limit, schema), "n_bytes long, n_tokens long, over_limit boolean", text
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size in bytes and byte-pair tokens of each document, and whether it exceeds a
    context of 512 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(documents(spark, root).select("doc_id", "text"), path)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")
