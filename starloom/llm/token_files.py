"""Token ids of a corpus in compressed, checksummed packs."""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from starloom.llm.arrow import as_bytes, column, once_per_worker
from starloom.llm.range_coder import Pack, compress, decompress

#: Ids that a pack closes at; it always holds whole documents.
PACK_IDS = 4_000_000
REMEMBERED = 500_000
#: Bytes of text whose unknown chunks go to the tokenizer together.
_GROUP = 2_000_000
#: Chunks in one call's text.
_ROW = 20
_PACK = ("part int, seq int, before long, docs array<struct<id:{id},n:long>>, n_ids long, "
         "sizes array<int>, checksums array<long>, payload binary")


class ChunkTokenizer:
    """Byte-level BPE ids of whole texts, with the ids of recurring chunks remembered.

    Byte-level rules never join text across a single space or line break that
    has other characters on both sides: the space goes to the word after it,
    the break stands alone.  Texts are cut there, new chunks go to the library,
    and texts with any other white space go there whole.
    """

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.line_break, = self._ask(["\n"])
        self.known: dict[bytes, bytes | None] = {}

    def _ask(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _learn(self, chunks: set[bytes]) -> None:
        new = [c for c in chunks if c not in self.known]
        if len(self.known) + len(new) > REMEMBERED:  # what the texts at hand use stays
            self.known = {c: self.known[c] for c in chunks if c in self.known}
        alone = []
        for chunk in new:
            text = chunk.decode("utf-8", "replace")
            inner = text[text[:1] == " ":]
            if inner and not (inner[0].isspace() or inner[-1].isspace()):
                alone.append((chunk, text))
            else:
                self.known[chunk] = self.line_break if chunk == b"\n" else None
        # One call costs much more than a short text, so chunks go in rows, parted by line breaks.
        for i in range(0, len(alone), _ROW * 1000):
            part = alone[i:i + _ROW * 1000]
            rows = self._ask(["\n".join([text for _, text in part[j:j + _ROW]]) for j in range(0, len(part), _ROW)])
            joined = self.line_break.join(rows)
            ends = np.flatnonzero(np.frombuffer(joined, "<u4") == np.frombuffer(self.line_break, "<u4")) * 4
            at = 0
            for (chunk, _), end in zip(part, [*ends.tolist(), len(joined)], strict=True):
                self.known[chunk] = joined[at:end]
                at = end + 4

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        cut = [t.replace(b" ", b"\0 ").replace(b"\n", b"\0\n\0").split(b"\0") if t and b"\0" not in t else None
               for t in texts]
        self._learn({c for chunks in cut if chunks for c in chunks})
        out = []
        for text, chunks in zip(texts, cut):
            try:
                ids = b"".join(map(self.known.__getitem__, chunks)) if chunks else None
            except TypeError:  # a chunk that can't stand alone
                ids = None
            out.append(np.frombuffer(self._ask([text.decode("utf-8", "replace")])[0] if ids is None else ids, "<u4"))
        return out


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text", pack_ids: int = PACK_IDS) -> None:
    """Encode every whole text, add ``end_id`` and write the ids in ascending order of document id.

    ``definition`` is the content of a byte-level BPE file of the ``tokenizers``
    library.  ``path`` must be new; it becomes a Parquet table of packs, each
    with its documents' ids and lengths.  Rows are dealt by ranges of the id, so
    packs of one task follow those of the task before.

    A null text is empty and leaves just the end id.  Null ids come first; rows
    that share an id are ordered by a hash of their text.
    """
    job, shared = uuid4().hex, docs.sparkSession.sparkContext.broadcast(definition)
    slim = docs.select(column(docs, id_col).alias("id"), column(docs, text_col).alias("text"))
    ordered = slim.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    schema = T._parse_datatype_string(_PACK.format(id=slim.schema["id"].dataType.simpleString()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        tokenizer = once_per_worker(job, lambda: ChunkTokenizer(shared.value))
        part, seq, before, names, held, size = TaskContext.get().partitionId(), 0, 0, [], [], 0

        def close() -> pa.RecordBatch:
            pack = compress(np.concatenate(held))
            return pa.RecordBatch.from_pylist([{
                "part": part, "seq": seq, "before": before, "docs": [{"id": i, "n": len(x)} for i, x in zip(names, held)],
                "n_ids": pack.n_ids, "sizes": pack.sizes, "checksums": pack.checksums,
                "payload": pack.payload}], to_arrow_schema(schema))

        for b in batches:
            ids, texts = b.column(0).to_pylist(), as_bytes(b.column(1))
            ends = np.cumsum([len(t) for t in texts]) // _GROUP
            for g in np.unique(ends):
                i, j = np.searchsorted(ends, [g, g + 1])
                for name, found in zip(ids[i:j], tokenizer.encode(texts[i:j])):
                    names.append(name)
                    held.append(np.append(found, np.uint32(end_id)))
                    size += len(held[-1])
                    if size >= pack_ids:
                        yield close()
                        seq, before, names, held, size = seq + 1, before + size, [], [], 0
        if held:
            yield close()

    ordered.mapInArrow(run, schema).write.parquet(path)


def _read(spark: SparkSession, path: str, fields: str, make) -> DataFrame:
    packs = spark.read.parquet(path)
    # One row per task that wrote, of which a job has no more than shuffle partitions.
    sums = sorted((r.part, r.n) for r in packs.groupBy("part").agg(F.sum("n_ids").alias("n")).collect())
    first = dict(zip([p for p, _ in sums], np.cumsum([0, *(n for _, n in sums)]).tolist()))
    kind = packs.schema["docs"].dataType.elementType["id"].dataType.simpleString()
    schema = T._parse_datatype_string(f"id {kind}, start long, n_tokens long, {fields}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        kinds = to_arrow_schema(schema)
        for b in batches:
            for row in range(b.num_rows):
                part, _, before, docs, *pack = (c[row].as_py() for c in b.columns)
                ids = decompress(Pack(*pack))
                n = np.array([d["n"] for d in docs], np.int64)
                ends = np.cumsum(n)
                lists = [[d["id"] for d in docs], ends - n + first[part] + before, n, make(ids, ends - n, ends)]
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(lists, kinds)], schema=kinds)

    return packs.mapInArrow(run, schema)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids`` of each document, end id included."""
    return _read(spark, path, "ids array<long>", lambda ids, a, b: [ids[i:j].astype(np.int64) for i, j in zip(a, b)])


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_tokens``, with ``crc32`` of the ids as little-endian 32-bit numbers in their place."""
    return _read(spark, path, "crc32 long", lambda ids, a, b: [zlib.crc32(ids[i:j]) for i, j in zip(a, b)])
