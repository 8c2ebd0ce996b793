"""Web archives (WARC) of Zstandard frames: one frame per record, with the archive's dictionary up front.

Archives are written by Spark itself, each partition to one file, so that they can lie in any store. The text writer
passes bytes through and puts its line separator behind each row; that separator is an empty skippable frame here,
which every Zstandard reader passes over.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tipwise.session import new_run_dir

#: Frame that holds the dictionary, and an empty frame that says nothing.
DICTIONARY_MAGIC = 0x184D2A5D
SEPARATOR = "P*M\x18\0\0\0\0"
FRAME_MAGIC = 0xFD2FB528
#: Payloads from this size on are stored once.
SHARED_BYTES = 1000
DICTIONARY_BYTES = 32_768
#: The dictionary is trained on the first records of an archive, up to so many bytes.
SAMPLE_BYTES = 1_000_000
CHUNK = 65_536
PAGE_URN = "urn:page:"


class ArchiveError(ValueError):
    """An archive that breaks the format: bad frames, headers, lengths or digests."""


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One response record, or a revisit record without the payload where ``refers_to`` names the page that has it."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{PAGE_URN}{page_id}>",
               "WARC-Date": "1970-01-01T00:00:00Z",
               "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else f"{PAGE_URN}{page_id}",
               "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is None:
        block += payload
    else:
        headers |= {"WARC-Refers-To": f"<{PAGE_URN}{refers_to}>",
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    headers["Content-Length"] = str(len(block))
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), "", ""]).encode() + block + b"\r\n\r\n"


def _headers(head: bytes, first: str) -> dict[str, str]:
    start, *lines = head.decode("utf-8").split("\r\n")
    if not re.match(first, start):
        raise ArchiveError(f"a record starts with {start[:40]!r}")
    pairs = [line.partition(":") for line in lines]
    if any(not colon for _, colon, _ in pairs):
        raise ArchiveError("a header line has no colon")
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page(urn: str) -> int | None:
    value = urn.strip("<>").removeprefix(PAGE_URN)
    return None if value == "None" else int(value)


def parse_record(record: bytes) -> tuple[int | None, int, str, str, int | None]:
    """Page, payload length, hex SHA-1, type and page referred to of one record, all of them validated."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = _headers(head, r"WARC/1\.[01]$")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length", "warc-payload-digest"} - headers.keys()
    if missing:
        raise ArchiveError(f"headers are missing: {sorted(missing)}")
    block, end = rest[:-4], rest[-4:]
    if len(block) != int(headers["content-length"]) or end != b"\r\n\r\n":
        raise ArchiveError(f"a record of {headers['content-length']} bytes has {len(block)}")
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(_headers(http, "HTTP/")["content-length"])
    kind = headers["warc-type"]
    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
    if kind == "response" and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        raise ArchiveError("a payload differs from its length or digest")
    if kind not in ("response", "revisit") or kind == "revisit" and (payload or "warc-refers-to" not in headers):
        raise ArchiveError(f"a record of type {kind!r} is not as it should be")
    refers = headers.get("warc-refers-to")
    return _page(headers["warc-record-id"]), length, digest, kind, _page(refers) if refers else None


def archive_frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """Frames of one archive: the dictionary, if the first records suffice to train one, then a frame per record."""
    import zstandard

    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not sample:
        return
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:  # too few or too small records: such an archive goes without
        trained = b""
    yield DICTIONARY_MAGIC.to_bytes(4, "little") + len(trained).to_bytes(4, "little") + trained
    packer = zstandard.ZstdCompressor(write_checksum=True, **(
        {"dict_data": zstandard.ZstdCompressionDict(trained)} if trained else {}))
    for record in sample:
        yield packer.compress(record)
    for record in records:
        yield packer.compress(record)


def read_frames(archive: bytes) -> Iterator[bytes]:
    """Records of one archive, one per frame; the dictionary comes from the leading skippable frame."""
    import zstandard

    view, at, unpacker = memoryview(archive), 0, None
    while at < len(view):
        magic = int.from_bytes(view[at:at + 4], "little")
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            end = at + 8 + int.from_bytes(view[at + 4:at + 8], "little")
            if end > len(view):
                raise ArchiveError("a skippable frame is cut off")
            if at == 0 and magic == DICTIONARY_MAGIC and end > at + 8:
                words = bytes(view[at + 8:end])
                if words[:4] == FRAME_MAGIC.to_bytes(4, "little"):  # the dictionary may be packed itself
                    words = zstandard.ZstdDecompressor().decompressobj().decompress(words)
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words))
            at = end
            continue
        if magic != FRAME_MAGIC:
            raise ArchiveError(f"no frame starts at byte {at}")
        unpacker = unpacker or zstandard.ZstdDecompressor()
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ArchiveError("the last frame is cut off")
            parts.append(frame.decompress(view[at:at + CHUNK]))
            at += min(CHUNK, len(view) - at)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives below ``path``.

    Null html is an empty payload. Of equal payloads of ``SHARED_BYTES`` or more, the largest page id holds the
    payload and the others refer to it; rows that repeat that id hold it too, and a null id counts as smallest.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    # Short payloads refer to nothing; a key of their own deals them out evenly.
    keyed = pages.select("page_id", "url", payload.alias("payload"), F.when(F.length(payload) >= SHARED_BYTES, F.sha1(payload))
                         .otherwise(F.xxhash64("page_id", "url").cast("string")).alias("digest"))
    holders = keyed.where(F.length("payload") >= SHARED_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1 and holder is not null")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to")
    rows = keyed.join(holders, "digest", "left").select("page_id", "url", "payload", refers_to)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (build_record(*(value.as_py() for value in row)) for batch in batches for row in zip(*batch.columns))
        for frame in archive_frames(records):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])

    rows.mapInArrow(pack, "frame binary").select(F.col("frame").cast("string")).write.options(
        lineSep=SEPARATOR, compression="none", maxRecordsPerFile=0).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives below ``path``, each checked: a broken archive fails the job."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        for batch in batches:
            for content in batch.column("content"):
                rows = [parse_record(record) for record in read_frames(content.as_py())]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        unpack, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives in the scratch folder and read back: what each record says."""
    path = new_run_dir(spark, "web-archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_archives(spark, path)
