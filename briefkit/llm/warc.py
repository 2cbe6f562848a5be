"""Web archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A bundle ends
with the seek table of the Zstandard seekable format, and an index maps each
record to its bundle, its frame and its offset in the decompressed frame, so
one record is read without the rest.

Tasks write bundles under new names, and only the index, which Spark commits,
says which bundles count: what a lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briefkit.config import run_dir
from briefkit.llm.common import corpus_table, stored
from briefkit.sources.files import open_path

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
_READ_BYTES = 8 << 20       # compressed frames read by one task
REVISIT_BYTES = 1000       # shorter payloads are stored again: a revisit record would save nothing
_SEEK_FRAME, _SEEK_END = 0x184D2A5E, 0x8F92EAB1
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id {id}, bundle string, frame int, frame_start bigint, frame_bytes bigint, offset bigint, length bigint"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Footer of a bundle from its frames' compressed and decompressed sizes."""
    entries = b"".join(struct.pack("<II", *frame) for frame in frames)
    return struct.pack("<II", _SEEK_FRAME, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0, _SEEK_END)


def read_seek_table(end: bytes) -> list[tuple[int, int]]:
    """Frame sizes from the last bytes of a bundle."""
    count, flags, magic = struct.unpack("<IBI", end[-9:])
    if magic != _SEEK_END or flags:
        raise ValueError("not a bundle with a plain seek table")
    return [struct.unpack_from("<II", end, len(end) - 9 - 8 * (count - n)) for n in range(count)]


class _Bundle:
    """One archive file that grows frame by frame."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        files, path = open_path(self.path)
        files.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.out, self.frames, self.start = files.open_output_stream(path, compression=None), [], 0

    def add(self, frame: bytes) -> tuple[int, int, int]:
        packed = zstandard.ZstdCompressor(level=3).compress(frame)
        self.out.write(packed)
        self.frames.append((len(packed), len(frame)))
        self.start += len(packed)
        return len(self.frames) - 1, self.start - len(packed), len(packed)

    def close(self) -> None:
        self.out.write(seek_table(self.frames))
        self.out.close()


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to) -> bytes:
    """A WARC record; a revisit states the full payload's digest and length but holds no payload."""
    body = payload if refers_to is None else b""
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(body)}", f"X-Payload-Length: {len(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + " ".join(url.split()))
    if page_id is not None:
        head.append(f"X-Page-Id: {page_id}")
    if refers_to is not None:
        head += [f"WARC-Profile: {_REVISIT_PROFILE}", f"X-Refers-To-Page: {refers_to}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def with_refers_to(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``digest`` and, where an equal payload of a
    larger ``page_id`` is stored, that id as ``refers_to``."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    copies = (rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("largest"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"))
    return (rows.join(stored(copies, "warc-copies"), "digest", "left")
            .select("page_id", "url", "payload", "digest",
                    F.when(~F.col("page_id").eqNullSafe(F.col("largest")), F.col("largest")).alias("refers_to")))


def write_archives(pages: DataFrame) -> DataFrame:
    """Write one record per row of ``pages`` and return the index of the archives.

    Of equal payloads of at least 1000 bytes the one with the largest
    ``page_id`` is stored and the others revisit it (rows that repeat that id
    are stored again).  NULL html is an empty payload and a NULL url or id is
    left out of the record.  Other columns are ignored; an empty table gives an
    empty index.
    """
    folder = run_dir(pages.sparkSession, "corpus/warc-bundles")
    schema = INDEX.format(id=pages.schema["page_id"].dataType.simpleString())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, frame, held = None, bytearray(), []

        def flush() -> pa.RecordBatch:
            number, start, size = bundle.add(bytes(frame))
            rows = pa.table({"page_id": pa.array([row[0] for row in held], id_type), "offset": [row[1] for row in held],
                             "length": [row[2] for row in held]})
            count = len(held)
            return pa.RecordBatch.from_arrays(
                [rows["page_id"].combine_chunks(), pa.array([bundle.path] * count), pa.array([number] * count, pa.int32()),
                 pa.array([start] * count), pa.array([size] * count), rows["offset"].combine_chunks(),
                 rows["length"].combine_chunks()], names)

        names = [part.split()[0] for part in schema.split(", ")]
        for batch in batches:
            id_type = batch.schema.field("page_id").type
            for at in range(batch.num_rows):
                page_id, url, payload, digest, refers_to = (column[at].as_py() for column in batch.columns)
                data = record(page_id, url, payload, digest, refers_to)
                bundle = bundle or _Bundle(folder)
                held.append((page_id, len(frame), len(data)))
                frame += data
                if len(frame) >= FRAME_BYTES:
                    yield flush()
                    frame, held = bytearray(), []
                    if bundle.start >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
        if held:
            yield flush()
        if bundle:
            bundle.close()

    return stored(with_refers_to(pages).mapInArrow(write, schema), "warc-index")


def read_archives(index: DataFrame, payload: bool = True) -> DataFrame:
    """The records that ``index`` lists, read frame by frame: ``page_id``,
    ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``payload``
    (NULL for revisits, or for all when not asked for).

    Any selection of index rows can be given: only their frames are read.
    """
    id_type = index.schema["page_id"].dataType.simpleString()
    schema = (f"page_id {id_type}, payload_bytes bigint, payload_digest string, record_type string, "
              f"refers_to {id_type}, payload binary")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frame in batch.to_pylist():
                files, path = open_path(frame["bundle"])
                with files.open_input_file(path) as source:
                    data = zstandard.ZstdDecompressor().decompressobj().decompress(source.read_at(frame["frame_bytes"], frame["frame_start"]))
                rows = []
                for place in frame["records"]:
                    fields, body = parse_record(data[place["offset"]:place["offset"] + place["length"]])
                    stored_here = fields["WARC-Type"] == "response"
                    rows.append({
                        "page_id": place["page_id"], "record_type": fields["WARC-Type"],
                        "payload_bytes": len(body) if stored_here else int(fields["X-Payload-Length"]),
                        "payload_digest": hashlib.sha1(body).hexdigest() if stored_here
                        else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                        "refers_to": None if stored_here else type(place["page_id"] or 0)(fields["X-Refers-To-Page"]),
                        "payload": body if payload and stored_here else None})
                id_kind = batch.schema.field("records").type.value_type.field("page_id").type
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("page_id", id_kind), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", id_kind), ("payload", pa.binary())]))

    frames = (index.groupBy("bundle", "frame_start", "frame_bytes")
              .agg(F.collect_list(F.struct("page_id", "offset", "length")).alias("records")))
    size = index.select("bundle", "frame_start", "frame_bytes").distinct().agg(F.sum("frame_bytes")).first()[0] or 0
    return frames.repartition(size // _READ_BYTES + 1, "bundle", "frame_start").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, then report what the archives hold."""
    index = write_archives(corpus_table(spark, tables, "pages"))
    return read_archives(index, payload=False).drop("payload")
