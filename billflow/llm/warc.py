"""Web archives (WARC): parallel writing, and reading that verifies record boundaries.

A WARC record names its own length, so the records of a file form a chain from its
first byte. Reading tasks start anywhere in a file and find every place that looks
like a record, also those inside payloads that quote an archive. Each candidate
points to where its successor would start. Following these pointers from the start
of the file, first within a task's block and then from block to block with doubling
steps, keeps exactly the true records.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billflow.llm.storage import saved

#: Every record starts with this and the rest of its version line.
MAGIC = b"WARC/1."
_VERSIONS = (b"0\r\n", b"1\r\n")
_END = b"\r\n\r\n"
#: File blocks up to which a small row for each goes to every task; beyond, fragments are shuffled.
BROADCAST_BLOCKS = 200_000
_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*([0-9]{1,18})[ \t]*\r$")


def write_warc(pages: DataFrame, path: str, min_revisit_bytes: int = 1000, id_col: str = "page_id",
               url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record per row to WARC files under ``path``, one file per task.

    Payloads are stored as HTTP responses. Of equal payloads of at least
    ``min_revisit_bytes`` bytes, the row with the largest id becomes the response and
    the others become revisits that refer to it. A null payload is empty; a null url
    leaves out the target. A row without id is always a response of its own.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("body"))
    # Only payloads that repeat are listed; where the list is short, pages are not shuffled.
    origins = saved(rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("body")
                    .agg(F.max("id").alias("origin"), F.count("*").alias("copies")).where("copies > 1")
                    .select("body", "origin"), "origins")
    revisit = F.coalesce(F.col("id") != F.col("origin"), F.lit(False))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    urn = lambda column: F.concat(F.lit("<urn:x-record:"), column.cast("string"), F.lit(">"))
    size = F.octet_length("payload").cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", size), F.lit("\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    target = F.regexp_replace(F.col("url"), r"[\x00-\x20\x7F]", "%20")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.when(F.col("id").isNull(), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))).otherwise(urn(F.col("id")))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", target), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1("payload"))),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", urn(F.col("origin"))),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    rows.join(origins, "body", "left").select(record.alias("record")).write.option("lineSep", _END.decode()).text(path)


def record_length(fragment: bytes) -> int | None:
    """Bytes from a record's magic to its successor's, or None if this is no record head."""
    head = fragment.find(_END) if fragment.startswith(_VERSIONS) else -1
    length = _LENGTH.search(fragment, 0, head + 2) if head >= 0 else None
    return len(MAGIC) + head + len(_END) + int(length[1]) + len(_END) if length else None


def follow_within(starts: list[int], lengths: list[int | None]) -> list[tuple[int, int, int]]:
    """Per candidate of a block: its start, where its chain leaves the block, and the
    last record of the chain in the block."""
    where = dict(zip(starts, range(len(starts))))
    ways: list[tuple[int, int] | None] = [None] * len(starts)
    for i in range(len(starts) - 1, -1, -1):
        if lengths[i] is not None:
            successor = starts[i] + lengths[i]
            ahead = ways[where[successor]] if successor in where else None
            ways[i] = ahead or (successor, starts[i])
    return [(start, *way) for start, way in zip(starts, ways) if way]


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("file", pa.string()), ("block", pa.int64()), ("bytes", pa.int64()), ("start", pa.int64()),
                        ("leaves", pa.int64()), ("last", pa.int64())])
    here, at, starts, lengths = None, 0, [], []

    def block() -> pa.RecordBatch:
        rows = [(*here, None, *way) for way in follow_within(starts, lengths)] + [(*here, at, None, None, None)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        for file, begin, fragment in zip(*(batch.column(i) for i in range(3))):
            if (key := (file.as_py(), begin.as_py())) != here:
                if here:
                    yield block()
                here, at, starts, lengths = key, 0, [], []
            content = fragment.as_py()
            # What stands before the first magic is empty in a web archive.
            if here[1] == 0 and (at == 0 and content or at == len(MAGIC) and not content.startswith(_VERSIONS)):
                raise ValueError(f"{here[0]} does not begin with a WARC record of version 1.0 or 1.1")
            starts.append(at - len(MAGIC))
            lengths.append(record_length(content))
            at += len(content) + len(MAGIC)
    if here:
        yield block()


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contents of records: whole ones, and parts of those that cross a block's border."""
    here, at, record, due, held, first = None, 0, None, None, [], True

    def piece() -> tuple:
        content = b"".join(held)
        whole = first and record + len(MAGIC) + len(content) >= due
        return here[0], record, at, content, whole

    out: list[tuple] = []
    for batch in batches:
        for file, begin, offset, entry, opened, fragment in zip(*(batch.column(i) for i in range(6))):
            if (key := (file.as_py(), begin.as_py())) != here:
                if held and record is not None:
                    out.append(piece())
                here, at, record, due, held, first = key, offset.as_py(), opened.as_py(), entry.as_py(), [], False
            content = fragment.as_py()
            if due is not None and at - len(MAGIC) == due:
                if held and record is not None:
                    out.append(piece())
                record, held, first = due, [content], True
                due = record + (record_length(content) or 0)
            else:
                held.extend((MAGIC, content) if at else (content,))
            at += len(content) + len(MAGIC)
        if out:
            yield _piece_batch(out)
            out = []
    if held and record is not None:
        yield _piece_batch([piece()])


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.bool_())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      names=["file", "record", "at", "content", "whole"])


def _reachable(candidates: DataFrame) -> DataFrame:
    """Chain entries into blocks that can be reached from the start of their file."""
    entries = (candidates.select("file", F.col("start").alias("entry"), F.col("leaves").alias("to"))
               .join(candidates.select("file", F.col("leaves").alias("entry")).union(
                   candidates.select("file", F.lit(0).cast("long"))).distinct(), ["file", "entry"], "left_semi"))
    entries = saved(entries, "entries")
    reached = entries.where("entry = 0").select("file", "entry")
    steps = saved(entries.join(entries.select("file", F.col("entry").alias("to")), ["file", "to"], "left_semi"), "steps")
    while not steps.isEmpty():
        # All entries within so many steps are known; as many again lie one doubled step ahead.
        reached = saved(reached.union(reached.join(steps, ["file", "entry"]).select("file", "to")), "reached")
        further = steps.select("file", F.col("entry").alias("to"), F.col("to").alias("beyond"))
        steps = saved(steps.join(further, ["file", "to"]).select("file", "entry", F.col("beyond").alias("to")), "steps")
    return reached


def _fragments(spark: SparkSession, path: str) -> DataFrame:
    """The archive cut at every record magic, with the file block that a task reads.

    Spark derives the blocks from the settings of the session that opened the files and
    from the cores present. A session of its own fixes both, so that repeated reads cut the
    files alike, whatever the cluster gains or loses in between.
    """
    fixed = spark.newSession()
    for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        fixed.conf.set(name, spark.conf.get(name))
    cores = str(spark.sparkContext.defaultParallelism)
    fixed.conf.set("spark.sql.files.minPartitionNum", spark.conf.get("spark.sql.files.minPartitionNum", None) or cores)
    # The union puts the rows back into the caller's session.
    opened = fixed.read.option("lineSep", MAGIC.decode()).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("fragment"))
    return spark.createDataFrame([], opened.schema).union(opened)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of uncompressed WARC files of version 1.0 or 1.1.

    Returns one row per record: ``file``, ``offset``, ``header`` (map with lower-case
    names), ``content`` (the record's block) and, where the block is an HTTP message,
    its ``http_header`` and ``payload``. Text that merely looks like a record inside a
    payload stays payload. Bytes after a broken length belong to no record. A file that
    is not empty and does not begin with a record raises an error.
    """
    source = _fragments(spark, path)
    found = saved(source.mapInArrow(_candidates, "file string, block long, bytes long, start long, leaves long, last long"),
                  "candidates")
    in_file = Window.partitionBy("file").orderBy("block")
    blocks = (found.where("bytes is not null").select("file", "block", "bytes")
              .withColumn("offset", F.sum("bytes").over(in_file) - F.col("bytes")))
    shifted = (found.where("bytes is null").join(blocks.drop("bytes"), ["file", "block"])
               .select("file", "block", *[(F.col(c) + F.col("offset")).alias(c) for c in ("start", "leaves", "last")]))
    candidates = saved(shifted, "shifted")
    entries = (candidates.join(_reachable(candidates).withColumnRenamed("entry", "start"), ["file", "start"], "left_semi"))
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    borders = saved(blocks.join(entries, ["file", "block"], "left")
                    .withColumn("opened", F.last("last", ignorenulls=True).over(before))
                    .select("file", "block", "offset", F.col("start").alias("entry"), "opened"), "borders")
    if borders.count() <= BROADCAST_BLOCKS:
        placed = source.join(F.broadcast(borders), ["file", "block"], "left")
    else:
        numbered = source.withColumn("n", F.monotonically_increasing_id())
        placed = (numbered.join(borders, ["file", "block"], "left").repartition("file", "block")
                  .sortWithinPartitions("file", "block", "n"))
    offset = F.when(F.col("offset").isNull(), F.raise_error(F.lit("the archive changed while it was read"))).otherwise(F.col("offset"))
    pieces = (placed.select("file", "block", offset.alias("offset"), "entry", "opened", "fragment")
              .mapInArrow(_pieces, "file string, record long, at long, content binary, whole boolean"))
    return _parsed(pieces)


def _parsed(pieces: DataFrame) -> DataFrame:
    parts = (pieces.where("not whole").groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("at", "content"))).alias("parts"))
             .select("file", "record", F.aggregate("parts", F.lit(b""), lambda all, part: F.concat(all, part["content"])).alias("content")))
    records = pieces.where("whole").select("file", "record", "content").union(parts)
    return records.mapInArrow(_parse, "file string, offset long, header map<string,string>, content binary, "
                                      "http_header map<string,string>, payload binary")


def _fields(head: bytes) -> list[tuple[str, str]]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    return list({name.strip().lower(): value.strip() for name, colon, value in pairs if colon}.items())


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = pa.map_(pa.string(), pa.string())
    for batch in batches:
        headers, blocks, https, payloads = [], [], [], []
        for content in batch.column(2):
            head, _, rest = content.as_py().partition(_END)
            header = _fields(head)
            block = rest[:int(dict(header)["content-length"])]
            http, _, payload = block.partition(_END)
            is_http = dict(header).get("content-type", "").startswith("application/http")
            headers.append(header)
            blocks.append(block)
            https.append(_fields(http) if is_http else None)
            payloads.append(payload if is_http else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(headers, fields), pa.array(blocks, pa.binary()),
             pa.array(https, fields), pa.array(payloads, pa.binary())],
            names=["file", "offset", "header", "content", "http_header", "payload"])


def record_id(urn: Column) -> Column:
    """The row id behind a record's URN."""
    return F.regexp_extract(urn, r"urn:x-record:(-?[0-9]+)", 1).try_cast("long")
